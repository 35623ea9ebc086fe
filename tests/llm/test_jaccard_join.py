import random
import re
from itertools import combinations

import numpy as np
import pytest

from quayside.llm import arrays, jaccard_join, signature_tree
from quayside.llm.components import connected_components
from quayside.llm.jaccard_join import drop_near_duplicates, jaccard_components
from quayside.llm.shingles import match_signatures, compute_partition_signatures
from quayside.scratch import materialize
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    random_text,
)
from tests.support import assert_same_rows, make_df, collect_rows, stages_run


def is_similar(left, right, percent):
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def brute_force(rows, width, percent):
    tokenized = [
        re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        for _, text in rows
    ]
    starts = [range(max(len(words) - width + 1, bool(words))) for words in tokenized]
    shingle_sets = [
        {tuple(words[pos : pos + width]) for pos in positions}
        for words, positions in zip(tokenized, starts)
    ]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for left, right in combinations(range(len(rows)), 2):
        if is_similar(shingle_sets[left], shingle_sets[right], percent):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            for member in (merged := components[left] | components[right]):
                components[member] = merged
    for (doc_id, _), shingles, component, degree in zip(
        rows, shingle_sets, components, degrees
    ):
        ids = [rows[member][0] for member in component if rows[member][0] is not None]
        yield doc_id, len(shingles), min(ids, default=None), degree


def make_near_duplicates(seed, count, vocab_size):
    """Generate token lists, most of which are slightly edited copies of an earlier list."""
    rng, token_lists = random.Random(seed), []
    while len(token_lists) < count:
        is_edit = len(token_lists) > 8
        tokens = (
            list(rng.choice(token_lists))
            if is_edit
            else rng.choices(range(vocab_size), k=1 + 9 * len(token_lists))
        )
        pos = rng.randint(1, len(tokens))
        tokens[pos : pos + rng.randint(0, 2)] = rng.choices(
            range(vocab_size), k=rng.randint(0, 2)
        )
        token_lists.append(tokens)
    return token_lists


def to_ragged_array(sets):
    values = np.concatenate(
        [
            np.sort(arrays.mix64(np.array(list(tokens), np.uint64) + 1))
            for tokens in sets
        ]
    )
    return values, arrays.lengths_to_offsets([len(tokens) for tokens in sets])


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_always_share_a_partition_signature(percent):
    sets = [
        *map(set, make_near_duplicates(percent, 200, 1000)),
        *(set(range(size)) for size in range(1, 150)),
    ]
    signatures, offsets = compute_partition_signatures(*to_ragged_array(sets), percent)
    signature_sets = [set(part) for part in np.split(signatures, offsets[1:-1])]
    pairs = [
        pair
        for pair in combinations(range(len(sets)), 2)
        if is_similar(sets[pair[0]], sets[pair[1]], percent)
    ]
    assert pairs and all(
        signature_sets[left] & signature_sets[right] for left, right in pairs
    )


def test_signatures_are_deduplicated_per_batch_and_exact_duplicates_do_not_match():
    signatures = np.array([7, 1, 7, 2, 3, 4, 3, 4, 7])
    offsets = np.array([0, 2, 4, 4, 6, 8, 9])
    has_match, unique_signatures, unique_offsets = match_signatures(
        signatures, offsets, np.array([10, 20, 0, 30, 30, 40])
    )
    assert has_match.tolist() == [True, True, False, False, False, True]
    assert [
        part.tolist() for part in np.split(unique_signatures, unique_offsets[1:-1])
    ] == [[7, 1], [2], [], [3, 4], [], []]


@pytest.mark.parametrize("bits_per_token", [1, 1000])
def test_traversal_prunes_most_pairs_without_false_negatives(
    monkeypatch, bits_per_token
):
    monkeypatch.setattr(signature_tree, "_BITS_PER_TOKEN", bits_per_token)
    sets = [set(tokens) for tokens in make_near_duplicates(0, 300, 5000)]
    batches = signature_tree.TokenSets(*to_ragged_array(sets)).similar_pairs(
        np.arange(300), None, 80
    )
    candidates = [
        (min(left, right), max(left, right), verified)
        for batch in batches
        for left, right, verified in zip(*batch)
    ]
    expected = {
        pair
        for pair in combinations(range(300), 2)
        if is_similar(sets[pair[0]], sets[pair[1]], 80)
    }
    assert (
        {pair[:2] for pair in candidates if pair[2]}
        <= expected
        <= {pair[:2] for pair in candidates}
    )
    assert len(set(candidates)) == len(candidates) < 300 * 299 / 4


@pytest.mark.parametrize(
    "width, percent, chunk", [(1, 50, 3000), (3, 90, 10**6), (5, 80, 2000)]
)
def test_incrementally_edited_texts_match_brute_force(spark, width, percent, chunk):
    texts = (
        " ".join(f"w{token}" for token in tokens)
        for tokens in make_near_duplicates(width, 250, 90)
    )
    rows = [(-i, text) for i, text in enumerate(texts)]
    result = jaccard_components(
        documents(spark, rows), words=width, percent=percent, chunk_shingles=chunk
    )
    assert_same_rows(collect_rows(result), brute_force(rows, width, percent))


def test_near_duplicate_cluster_with_borderline_members_matches_brute_force(spark):
    rng = random.Random(0)
    base_words = random_text("base", 150).split()

    def make_variant(doc_id):
        edit_positions = rng.sample(
            range(len(base_words)), rng.choice([0, 1, 1, 1, 2, 3])
        )
        return " ".join(
            f"x{doc_id}" if pos in edit_positions else word
            for pos, word in enumerate(base_words)
        )

    rows = [(doc_id, make_variant(doc_id)) for doc_id in range(200)]
    result = jaccard_components(
        documents(spark, rows), words=3, percent=90, chunk_shingles=12_000
    )
    assert_same_rows(collect_rows(result), brute_force(rows, 3, 90))


def test_dense_cluster_is_linked_without_pairwise_comparisons(spark, monkeypatch):
    def fail_if_called(tile):
        raise AssertionError("No pair should be compared.")

    monkeypatch.setattr(jaccard_join, "_tile_linker", lambda percent: fail_if_called)
    texts = [f"{random_text(0, 60)} visitor{i}" for i in range(3000)]
    assert {
        row[2:] for row in jaccard_components(documents(spark, texts)).collect()
    } == {(0, 2999)}


def test_edge_case_rows_case_folding_and_exact_threshold(spark):
    words = random_text("edge", 13).split()
    texts = [
        *map(" ".join, (words[:12], words[:11], words[1:])),
        "NO\tID",
        "É a",
        "é a",
        "",
        f"{LONG_TEXT} more",
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 10), (None, "alone")]
    result = jaccard_components(documents(spark, rows), words=3, percent=90)
    assert_same_rows(collect_rows(result), brute_force(rows, 3, 90))


@pytest.mark.parametrize("batch_rows", [1, 2, 100])
def test_null_ids_and_duplicate_rows_link_within_and_across_batches(spark, batch_rows):
    session = spark.newSession()
    text = random_text("odd", 60)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rows = 2 * [
        (None, text),
        (1, f"{text} a"),
        (1, f"{text} b"),
        (2, None),
        (None, None),
        (3, ""),
        (4, "alone"),
    ]
    result = jaccard_components(
        materialize(documents(session, rows)), words=3, percent=90
    )
    assert_same_rows(collect_rows(result), brute_force(rows, 3, 90))


def test_shuffles_signatures_once_and_skips_non_candidate_texts(spark):
    texts = [random_text(seed, 2000) for seed in range(200)]
    docs = materialize(
        documents(spark, [*texts, random_text("pair", 50), random_text("pair", 51)])
    )
    with stages_run(spark) as stages:
        linked = collect_rows(
            jaccard_components(docs, words=3, percent=90).filter("n_links > 0"),
            "doc_id",
        )
    signatures, _ = compute_partition_signatures(
        *to_ragged_array(len(texts) * [range(1998)]), 90
    )
    assert linked == [(200,), (201,)]
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.5 * len(signatures)
    assert sum(stage.shuffleWriteBytes() for stage in stages) < sum(map(len, texts)) / 2


def test_small_near_duplicate_groups_link_without_shuffling_individual_shingles(spark):
    texts = [
        f"{random_text(seed, 1000)} {suffix}" for seed in range(40) for suffix in "abc"
    ]
    docs = materialize(documents(spark, texts))
    with stages_run(spark) as stages:
        result = collect_rows(jaccard_components(docs, words=3, percent=90))
    assert_same_rows(result, brute_force(list(enumerate(texts)), 3, 90))
    assert sum(stage.shuffleWriteRecords() for stage in stages) < sum(
        row[1] for row in result
    )


@pytest.mark.parametrize("chunk", [2000, 10**6])
def test_overlapping_texts_link_transitively_across_groups_with_edge_case_rows(
    spark, chunk
):
    words = random_text("chain", 400).split()
    chain = [" ".join(words[start : start + 100]) for start in range(0, 300, 5)]
    pair = [(None, f"{random_text('pair', 80)} a"), (0, f"{random_text('pair', 80)} b")]
    rows = [*enumerate(chain), *pair, *pair, (1, None), (None, None), (2, "")]
    result = jaccard_components(
        documents(spark, rows), words=3, percent=90, chunk_shingles=chunk
    )
    assert_same_rows(collect_rows(result), brute_force(rows, 3, 90))


def test_drop_near_duplicates_keeps_one_row_per_component_with_all_columns(spark):
    text = random_text(0, 100)
    expected = [(1, f"{text} end"), (4, "twice"), (5, None), (6, None), (None, "no id")]
    deduped_df = drop_near_duplicates(
        documents(spark, [(3, text), (2, text), (None, text), (4, "twice"), *expected])
    )
    assert collect_sorted_by_id(deduped_df) == collect_sorted_by_id(
        documents(spark, expected)
    )


def test_connected_components_of_long_randomly_ordered_path(spark):
    path = random.Random(0).sample(range(1, 41), 40)
    edges = make_df(
        spark,
        "a long, b long",
        [*zip(path, path[1:]), (50, 51), (51, 50), (60, 60), (None, 0)],
    )
    assert dict(connected_components(edges).collect()) == dict.fromkeys(path, 1) | {
        50: 50,
        51: 50,
    }


def test_empty_table(spark):
    assert jaccard_components(documents(spark, [])).collect() == []
