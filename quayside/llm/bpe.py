"""Speculative byte-pair encoding (BPE) with verification, and the matching decoder.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the encoding of
that pair's bytes (Berglund and van der Merwe, 2023). The encoder therefore proposes tokens by greedy
longest match, verifies all pairs at once, and falls back to exact BPE only for words with an invalid pair.
There is no shuffle, and tasks receive only the vocabulary, whose size is fixed by the tokenizer file.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm import arrays
from quayside.llm.byte_level import (
    TOKEN_LIST_TYPE,
    ByteLevelEncoder,
    byte_alphabet,
    read_tokenizer_definition,
)

_NONE = -1


def encode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full text and return `doc_id`, `token_ids` and `n_tokens`, matching the `tokenizers` library.

    No special tokens are added, but any that appear literally in the text get their ids. Null or empty
    text yields no tokens. Rows are independent, so null ids and duplicate rows pass through. Other
    columns are dropped.
    """
    token_ids = arrays.map_texts(
        SpeculativeEncoder(tokenizer_path).encode, F.col("text"), "array<int>"
    )
    encoded = docs.select("doc_id", token_ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode(token_ids: Column, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    is replaced with U+FFFD.
    """
    decoder = Decoder(tokenizer_path)

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in arrays.bounded_slices(
                pc.list_value_length(batch).to_numpy(), arrays.SLICE_BYTES
            ):
                yield decoder.decode(batch[row_slice])

    return F.arrow_udf(decode_batches, "string")(F.coalesce(token_ids, F.array()))


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return the output of `encode` plus the `decoded` text, using one Python worker per task instead of two."""
    encoder = SpeculativeEncoder(tokenizer_path)
    decoder = Decoder(tokenizer_path)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = encoder.encode(texts)
        n_tokens = pc.list_value_length(ids).cast(pa.int64())
        return arrays.to_struct_array(
            token_ids=ids, n_tokens=n_tokens, decoded=decoder.decode(ids)
        )

    result = arrays.map_texts(
        round_trip, F.col("text"), "token_ids array<int>, n_tokens long, decoded string"
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


class Decoder:
    """Decodes batches of token id lists to text."""

    def __init__(self, path: str):
        bytes_by_id = _get_token_bytes(read_tokenizer_definition(path))
        self._unknown = max(bytes_by_id) + 1
        self._table = pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in range(self._unknown + 1)],
            pa.binary(),
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        token_bytes = self._table.take(
            np.where((ids >= 0) & (ids < self._unknown), ids, self._unknown)
        )
        offsets = arrays.lengths_to_offsets(pc.list_value_length(id_lists).to_numpy())
        joined = pc.binary_join(arrays.to_list_array(token_bytes, offsets), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


class SpeculativeEncoder(ByteLevelEncoder):
    """Proposes tokens greedily, verifies them and falls back to exact BPE where needed.

    Each merged token must be produced by exactly one merge of earlier tokens.
    """

    def __init__(self, path: str):
        definition = read_tokenizer_definition(path)
        super().__init__(definition)
        vocabulary = definition["model"]["vocab"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in definition["model"]["merges"]
        ]
        merges = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]

        self._byte_ids = [vocabulary[character] for character in byte_alphabet()]
        self._merges = {
            left << 32 | right: (rank, merged_id)
            for rank, (left, right, merged_id) in enumerate(merges)
        }
        self._lefts, self._rights, merged_ids = (
            np.array(merges, np.int64).reshape(-1, 3).T
        )
        self._pairs = pd.Index(self._lefts << 32 | self._rights)
        ranks = np.arange(len(merges))
        self._made_at = np.full(self.id_count, _NONE)
        self._made_at[merged_ids] = ranks
        max_child_rank = np.maximum(
            self._made_at[self._lefts], self._made_at[self._rights]
        )
        if (self._made_at[merged_ids] != ranks).any() or (
            max_child_rank >= ranks
        ).any():
            raise ValueError(
                f"The merges of {path} do not build each token once, from earlier ones."
            )

        # Do not propose unreachable tokens, which BPE would never produce from their own bytes.
        reachable = set(self._byte_ids)
        for (left, right, token_id), is_valid in zip(
            merges, self._stay_apart(self._lefts, self._rights, ranks)
        ):
            if is_valid and left in reachable and right in reachable:
                reachable.add(token_id)
        bytes_by_id = _get_token_bytes(definition)
        self._edges, self._token_at = _build_trie(
            {bytes_by_id[token_id]: token_id for token_id in reachable}
        )

    def encode_words(self, words: pa.Array) -> pa.Array:
        tokens, offsets = self.propose(words)
        failed_indices = self.failing_words(tokens, offsets)
        fallback_tokens = pa.array(
            [self.merge(word) for word in words.take(failed_indices).to_pylist()],
            TOKEN_LIST_TYPE,
        )
        take_indices = np.arange(len(words))
        take_indices[failed_indices] = len(words) + np.arange(len(failed_indices))
        return pa.concat_arrays(
            [arrays.to_list_array(tokens.astype(np.int32), offsets), fallback_tokens]
        ).take(take_indices)

    def propose(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word by greedy longest match and return a ragged array."""
        data, offsets = arrays.flatten_bytes(words)
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        longest_match = np.empty(len(data), np.int64)
        next_start = np.empty(len(data), np.int64)

        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[starts + depth]) + 1
            depth += 1
            tokens = self._token_at[nodes]
            matched = starts[tokens != _NONE]
            longest_match[matched], next_start[matched] = (
                tokens[tokens != _NONE],
                matched + depth,
            )
            active = (nodes > 0) & (starts + depth < word_ends[starts])
            starts, nodes = starts[active], nodes[active]

        is_token_start = np.zeros(len(data), bool)
        starts = offsets[:-1]
        while len(starts):
            is_token_start[starts] = True
            starts = next_start[starts][next_start[starts] < word_ends[starts]]
        return longest_match[is_token_start], np.searchsorted(
            np.flatnonzero(is_token_start), offsets
        )

    def failing_words(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the indices of words in which a merge would cross a proposed token boundary."""
        word_indices = arrays.row_indices(np.diff(offsets))
        pair_starts = np.flatnonzero(word_indices[:-1] == word_indices[1:])
        is_valid = self._stay_apart(
            tokens[pair_starts],
            tokens[pair_starts + 1],
            np.full(len(pair_starts), len(self._pairs)),
        )
        return np.unique(word_indices[pair_starts[~is_valid]])

    def merge(self, word: bytes) -> list[int]:
        """Run exact BPE in O(n log n), merging the lowest-ranked pair first and the leftmost on ties."""
        tokens = [*(self._byte_ids[byte] for byte in word), _NONE]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(word)))
        get_merge, heap = self._merges.get, []
        for pos in range(len(word) - 1):
            if merge := get_merge(tokens[pos] << 32 | tokens[pos + 1]):
                heap.append((merge, pos))
        heapq.heapify(heap)
        while heap:
            merge, pos = heapq.heappop(heap)
            right_pos = next_pos[pos]
            if get_merge(tokens[pos] << 32 | tokens[right_pos]) is not merge:
                continue
            tokens[pos], tokens[right_pos] = merge[1], _NONE
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for left, right in ((prev_pos[pos], pos), (pos, next_pos[pos])):
                if merge := get_merge(tokens[left] << 32 | tokens[right]):
                    heapq.heappush(heap, (merge, left))
        return [token for token in tokens if token != _NONE]

    def _stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Return True for each token pair whose boundary is not crossed by a merge ranked below `rank_limit`.

        Merges are undone in reverse order: the most recently merged token is replaced by its child at
        the boundary, and the resulting pair must not have been due to merge before that token was created.
        """
        is_valid = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        while len(pair_indices):
            rank = self._pairs.get_indexer(left << 32 | right)
            crosses_boundary = (rank != _NONE) & (rank < rank_limit)
            is_valid[pair_indices[crosses_boundary]] = False
            latest_rank = np.maximum(self._made_at[left], self._made_at[right])
            active = ~crosses_boundary & (latest_rank != _NONE)
            pair_indices = pair_indices[active]
            left = left[active]
            right = right[active]
            latest_rank = latest_rank[active]
            undo_right = self._made_at[right] == latest_rank
            left = np.where(undo_right, left, self._rights[latest_rank])
            right = np.where(undo_right, self._lefts[latest_rank], right)
            # Equal ranks merge left to right, so the boundary pair takes priority over the right token's merge.
            rank_limit = latest_rank + undo_right
        return is_valid


def _get_token_bytes(definition: dict) -> dict[int, bytes]:
    """Map each token id to its bytes."""
    char_to_byte = {
        ord(character): byte for byte, character in enumerate(byte_alphabet())
    }
    added_tokens = {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return added_tokens | {
        token_id: token_text.translate(char_to_byte).encode("latin-1")
        for token_text, token_id in definition["model"]["vocab"].items()
        if token_id not in added_tokens
    }


def _build_trie(vocabulary: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Build a trie and return its edges and the token id at each node.

    Edges are encoded as `node << 8 | byte`, and edge n leads to node n + 1.
    """
    children: dict[int, int] = {}
    terminal_nodes = []
    for token_bytes in vocabulary:
        node = 0
        for byte in token_bytes:
            node = children.setdefault(node << 8 | byte, len(children) + 1)
        terminal_nodes.append(node)
    token_by_node = np.full(len(children) + 1, _NONE)
    token_by_node[terminal_nodes] = list(vocabulary.values())
    return pd.Index(list(children)), token_by_node
