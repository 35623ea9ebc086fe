"""Token counting under a unigram model, using dynamic programming memoized in a trie.

The best segmentation of a prefix does not depend on what follows it. Each task therefore inserts its
distinct pre-tokens into a trie whose nodes cache the forward (Viterbi) score and token count of their
prefix. Shared prefixes are scored once, and a word's token count is read from its final node.
No shuffle is needed, and only the vocabulary is shipped to tasks.
"""

import math
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from quayside.llm import arrays

# SentencePiece scores an unknown character as the minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_SLICE_BYTES = 4 << 20


def read_piece_scores(path: str) -> dict[str, float]:
    """Read the log-probability of each non-special piece from a SentencePiece model.

    The whitespace marker is replaced with a space. Unigram models store log-probabilities directly.
    BPE models only store integer ranks, so their probabilities are estimated from each piece's
    position in the vocabulary using Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_byte,
        model.is_unused,
    )
    scores = {
        model.id_to_piece(piece_id).replace("▁", " "): model.get_score(piece_id)
        for piece_id in range(model.get_piece_size())
        if not any(is_special(piece_id) for is_special in special_checks)
    }
    if not all(score.is_integer() for score in scores.values()):
        return scores
    harmonic_sum = sum(1 / rank for rank in range(1, len(scores) + 1))
    return {
        piece: -math.log(rank * harmonic_sum) for rank, piece in enumerate(scores, 1)
    }


def count_tokens(
    docs: DataFrame, piece_scores: Mapping[str, float], *, trie_nodes: int = 600_000
) -> DataFrame:
    """Return `doc_id`, `n_pre_tokens`, `n_tokens` and `score` for the best segmentation of each full text.

    As in SentencePiece, a space is prepended to the text, and unknown characters fall back to one
    token per UTF-8 byte. A pre-token is a run of spaces plus the characters up to the next space.
    Ties between segmentations are broken in favour of the longer final piece. Each task resets its
    trie once it reaches `trie_nodes` nodes, which bounds memory without affecting results.

    Null and empty texts have zero tokens. Rows are processed independently, so null ids and duplicate
    rows pass through. Other columns are dropped.
    """
    trie = ForwardTrie(piece_scores, trie_nodes)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        words, offsets = _pre_tokenize(texts)
        encoded = words.dictionary_encode()
        word_stats = np.array(
            [trie.insert(word) for word in encoded.dictionary.to_pylist()]
        ).reshape(-1, 2)
        n_tokens, scores = arrays.row_sums(
            word_stats[encoded.indices.to_numpy()], offsets
        ).T
        return arrays.to_struct_array(
            n_pre_tokens=np.diff(offsets),
            n_tokens=n_tokens.astype(np.int64),
            score=scores,
        )

    normalized_text = F.when(
        F.col("text") != "",
        F.concat(F.lit(" "), F.replace("text", F.lit("▁"), F.lit(" "))),
    )
    counts = arrays.map_texts(
        count_batch_tokens,
        normalized_text,
        "n_pre_tokens long, n_tokens long, score double",
        _SLICE_BYTES,
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")


class ForwardTrie:
    """Trie of pre-tokens that caches the score and token count of each prefix's best segmentation."""

    def __init__(self, piece_scores: Mapping[str, float], max_nodes: int):
        # Index every suffix of each piece so the backward search for matching pieces can stop early.
        self._endings = {
            piece[start:]: -math.inf
            for piece in piece_scores
            for start in range(1, len(piece))
        }
        self._endings.update(piece_scores)
        self._unknown_score = min(piece_scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._max_nodes = max_nodes
        self._clear()

    def __len__(self) -> int:
        return len(self._children)

    def insert(self, word: str) -> tuple[int, float]:
        """Insert `word` and return its token count and score. Only uncached prefixes are scored."""
        if len(self._children) >= self._max_nodes:
            self._clear()
        children, node, path = self._children, 0, [0]
        for code_point in map(ord, word):
            edge = node << _CODE_POINT_BITS | code_point
            node = children.get(edge)
            if node is None:
                node = children[edge] = self._new_node(word, path)
            path.append(node)
        return self._counts[node], self._scores[node]

    def _new_node(self, word: str, path: list[int]) -> int:
        """Score the prefix of `word` that extends `path` by one character and return its new node id."""
        end = len(path)
        scores = self._scores
        counts = self._counts
        best_score = self._endings.get(word[end - 1], -math.inf)
        n_tokens = 1
        if best_score == -math.inf:
            best_score = self._unknown_score
            n_tokens = len(word[end - 1].encode())
        best_score = best_score + scores[path[-1]]
        n_tokens = n_tokens + counts[path[-1]]
        for start in range(end - 2, -1, -1):
            piece_score = self._endings.get(word[start:end])
            if piece_score is None:
                break
            if (score := scores[path[start]] + piece_score) >= best_score:
                best_score = score
                n_tokens = counts[path[start]] + 1
        scores.append(best_score)
        counts.append(n_tokens)
        return len(scores) - 1

    def _clear(self) -> None:
        self._children: dict[int, int] = {}
        self._scores, self._counts = array("d", [0.0]), array("q", [0])


def _pre_tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    data, offsets = arrays.flatten_bytes(texts)
    is_space = data == ord(" ")
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[1:-1] = is_space[1:] & ~is_space[:-1]
    split_mask[offsets] = True
    starts = np.flatnonzero(split_mask)
    return arrays.to_binary_array(data, starts).cast(
        pa.large_string()
    ), np.searchsorted(starts, offsets)
