import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm.crf import forward_backward
from quayside.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_identified,
    load_language_model,
    save_language_model,
)
from tests.llm.support import EDGE_CASE_ROWS, collect_sorted_by_id, documents

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Three synthetic languages that share the syllable "na".
SYLLABLES = {
    "ka": ["ka", "ki", "tu", "na"],
    "ör": ["ör", "sch", "ung", "na"],
    "ม": ["มา", "กิ", "น้ำ", "na"],
}


def generate_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def make_training_rows():
    return [
        (seed, generate_text(language, 80, seed), language)
        for seed, language in enumerate(list(SYLLABLES) * 20)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [(None, None, "ka"), (100, "123", "digits"), (101, "unlabelled", None)]
    return fit_language_model(
        documents(spark, make_training_rows() + edge_cases, LABELLED_SCHEMA), updates=40
    )


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    posteriors = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions, paths = np.arange(start, end), np.array(
            list(product(range(3), repeat=end - start)), int
        )
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            posteriors[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, offsets, transitions), (posteriors, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-5)


def test_predicts_language_of_unseen_texts(spark, model):
    languages = list(SYLLABLES) * 10
    texts = [
        generate_text(language, 12, seed) for seed, language in enumerate(languages, 99)
    ]
    result = collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in result] == languages and min(
        row.score for row in result
    ) > 0.9


def test_locates_language_switches_and_resolves_ambiguous_words_from_context(
    spark, model
):
    first = "kaki na tuka kika"
    second = "schung örsch na na ungör schör ör"
    (row,) = identify_languages(
        documents(spark, [f"«{first}», {second.upper()}!"]), model
    ).collect()
    assert row.spans == [
        (1, 1 + len(first), "ka"),
        (len(first) + 4, len(first) + 4 + len(second), "ör"),
    ]
    assert row.lang_pred == "ör" and row.score == pytest.approx(7 / 11, abs=0.05)


def test_long_text_is_scored_without_truncation(spark, model):
    (row,) = identify_languages(
        documents(
            spark, [f"{generate_text('ka', 20_000)} {generate_text('ม', 30_000)}"]
        ),
        model,
    ).collect()
    assert row.lang_pred == "ม" and row.score == pytest.approx(0.6, abs=0.02)


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    rows = [*EDGE_CASE_ROWS[:3], (3, "12 + 3 🙂 ́")]
    assert [
        row[1:]
        for row in collect_sorted_by_id(
            identify_languages(documents(spark, rows), model)
        )
    ] == [("und", 0.0, [])] * 4
    identified = collect_sorted_by_id(
        identify_languages(documents(spark, EDGE_CASE_ROWS[3:]), model)
    )
    assert len(identified) == 8 and all(
        row.lang_pred in SYLLABLES and 0 < row.score <= 1 for row in identified
    )

    monolingual_rows = [(None, generate_text("ka", 30))] * 2
    multilingual_row = (
        9,
        " ".join(generate_text(language, 30) for language in SYLLABLES),
    )
    assert collect_sorted_by_id(
        keep_identified(
            documents(spark, [*rows, multilingual_row, *monolingual_rows]), model
        )
    ) == collect_sorted_by_id(documents(spark, monolingual_rows))


def test_small_sample_covers_all_languages_and_is_independent_of_partitioning(spark):
    docs = documents(
        spark, [*make_training_rows(), (99, "rare words", "rare")], LABELLED_SCHEMA
    )
    base_model, repartitioned_model = (
        fit_language_model(df, sample_documents=20, updates=2)
        for df in (docs, docs.repartition(5))
    )
    assert "rare" in base_model.languages and np.array_equal(
        base_model.weights, repartitioned_model.weights
    )


def test_saved_model_round_trips_and_is_not_overwritten(spark, model, tmp_path):
    path = str(tmp_path / "model.npz")
    texts = pa.array(
        [f"{generate_text(language, 9)} na kaki" for language in SYLLABLES]
    )
    save_language_model(spark, model, path)
    assert load_language_model(spark, path).predict(texts) == model.predict(texts)
    with pytest.raises(FileExistsError):
        save_language_model(spark, model, path)


def test_unlabelled_corpus_keeps_all_texts_with_letters(spark):
    docs = documents(
        spark, [(0, "words", None), (1, "123", None), (2, None, None)], LABELLED_SCHEMA
    )
    assert [
        row.doc_id
        for row in collect_sorted_by_id(keep_identified(docs, fit_language_model(docs)))
    ] == [0]


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    empty_model = fit_language_model(documents(spark, [], LABELLED_SCHEMA))
    assert identify_languages(documents(spark, ["words"]), empty_model).collect() == [
        (0, "und", 0.0, [])
    ]
