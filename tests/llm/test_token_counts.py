import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import Unigram

from quayside.llm.corpus import get_tokenizer_path
from quayside.llm.token_counts import ForwardTrie, count_tokens, read_piece_scores
from tests.llm.support import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, collect_rows

PIECE_SCORES = read_piece_scores(get_tokenizer_path("piece_bpe_32k.model"))


def segmentations(word, scores):
    """Yield (score, token count) for every segmentation of `word`, longest final piece first."""
    if not word:
        yield 0.0, 0
    for split in range(len(word)):
        if word[split:] in scores:
            yield from (
                (score + scores[word[split:]], count + 1)
                for score, count in segmentations(word[:split], scores)
            )


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.dictionaries(st.text("ab", min_size=1, max_size=4), st.integers(-6, -1)),
    st.lists(st.text("ab", min_size=1, max_size=8)),
    st.sampled_from([3, 1000]),
)
def test_trie_finds_highest_scoring_segmentation(pieces, words, max_nodes):
    scores = {"a": -4, "b": -4} | pieces
    trie = ForwardTrie(scores, max_nodes)
    for word in words:
        assert trie.insert(word)[::-1] == max(
            segmentations(word, scores), key=lambda candidate: candidate[0]
        )


def test_shared_prefix_is_scored_once():
    trie = ForwardTrie(PIECE_SCORES, 1000)
    for word in (" nation", " national", " nations", " nation"):
        trie.insert(word)
    assert len(trie) == len(" national") + 1


def test_piece_probabilities_sum_to_one():
    assert sum(map(math.exp, PIECE_SCORES.values())) == pytest.approx(1)


def test_edge_case_counts_match_reference_unigram_model(spark):
    min_score = min(PIECE_SCORES.values())
    byte_fallback = [(f"<0x{byte:02X}>", min_score) for byte in range(256)]
    reference_model = Unigram(
        [("<unk>", min_score), *byte_fallback, *PIECE_SCORES.items()], 0, True
    )

    def expected_counts(doc_id, text):
        words = re.findall(" +[^ ]*", f" {text}".replace("▁", " ")) if text else []
        return (
            doc_id,
            len(words),
            sum(len(reference_model.tokenize(word)) for word in words),
        )

    rows = [*EDGE_CASE_ROWS, (8, "  spaced   out▁here ")]
    counts_df = count_tokens(documents(spark, rows), PIECE_SCORES, trie_nodes=5000)
    assert_same_rows(
        collect_rows(counts_df.drop("score")), [expected_counts(*row) for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(documents(spark, []), PIECE_SCORES).collect() == []
