"""Pre-tokenization and word caching shared by the byte-level tokenizers."""

import json
import re
from abc import ABC, abstractmethod
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quayside.llm import arrays

TOKEN_LIST_TYPE = pa.list_(pa.int32())

# English contraction suffixes that the byte-level split pattern keeps attached to their apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CACHE_BYTES = 24 << 20


def byte_alphabet() -> str:
    """Return the vocabulary character for each byte: itself if visible, otherwise the next unused code point."""
    unused_code_points = iter(range(256, 512))
    return "".join(
        chr(
            byte if chr(byte).isprintable() and byte != 32 else next(unused_code_points)
        )
        for byte in range(256)
    )


def read_tokenizer_definition(path: str) -> dict:
    """Read and validate a plain byte-level BPE `tokenizer.json`. Truncation and padding are not applied."""
    definition = json.loads(Path(path).read_text(encoding="utf-8"))
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag]
            for token in definition["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
    return definition


class ByteLevelEncoder(ABC):
    """Encodes batches of texts, with a size-limited cache of encoded words per task."""

    def __init__(self, definition: dict):
        self.added_ids = {
            token["content"].encode(): token["id"]
            for token in definition["added_tokens"]
        }
        self.id_count = 1 + max(
            [*definition["model"]["vocab"].values(), *self.added_ids.values()]
        )
        longest_first = sorted(self.added_ids, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or rb"(?!)")
        self._classes = arrays.CachedCharacterMap(_classify_character)
        self._forget_words()

    @abstractmethod
    def encode_words(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each word, given as UTF-8 bytes."""

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids for each text. Added tokens that appear literally get their own ids."""
        words, word_offsets = self.split(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
        return arrays.to_list_array(ids.values, ids.offsets.to_numpy()[word_offsets])

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts as the byte-level split pattern does, and return the words with per-text offsets."""
        data, offsets = arrays.flatten_bytes(texts)
        code_points, _ = arrays.flatten_code_points(texts)
        char_byte_offsets = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        added_byte_spans = [
            match.span()
            for bounds in pairwise(offsets)
            for match in self._added.finditer(data, *bounds)
        ]
        added_char_spans = np.searchsorted(
            char_byte_offsets, np.array(added_byte_spans, np.int64)
        )

        hard_boundaries = np.zeros(len(code_points) + 1, bool)
        hard_boundaries[np.searchsorted(char_byte_offsets, offsets)] = hard_boundaries[
            added_char_spans
        ] = True
        word_boundaries = _find_word_boundaries(
            code_points, self._classes(code_points), hard_boundaries
        )
        for start, end in added_char_spans:
            word_boundaries[start + 1 : end] = False
        word_starts = char_byte_offsets[word_boundaries]
        return arrays.to_binary_array(data, word_starts), np.searchsorted(
            word_starts, offsets
        )

    def _remembered(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget_words()
        # Build the hash table on this batch's words: one built on the cached words would be several times their size.
        batch_indices = pc.index_in(self._words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            batch_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        if len(cache_misses):
            cache_indices[cache_misses] = len(self._words) + np.arange(
                len(cache_misses)
            )
            new_words = distinct_words.take(cache_misses)
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, self.encode_words(new_words)])
        return self._ids.take(cache_indices)

    def _forget_words(self) -> None:
        self._words = pa.array(list(self.added_ids), pa.large_binary())
        self._ids = pa.array(
            [[token_id] for token_id in self.added_ids.values()], TOKEN_LIST_TYPE
        )


class LibraryEncoder(ByteLevelEncoder):
    """Encodes each distinct word with the `tokenizers` library."""

    def __init__(self, path: str):
        super().__init__(read_tokenizer_definition(path))
        self._model = Tokenizer.from_file(path).model
        self._alphabet = byte_alphabet()

    def encode_words(self, words: pa.Array) -> pa.Array:
        byte_level_words = (
            word.decode("latin-1").translate(self._alphabet)
            for word in words.to_pylist()
        )
        return pa.array(
            [
                [token.id for token in self._model.tokenize(word)]
                for word in byte_level_words
            ],
            TOKEN_LIST_TYPE,
        )


def _classify_character(character: str) -> int:
    """Classify a character by probing the library's pre-tokenizer, so that both use the same Unicode version."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample + character)) == 1:
            return char_class
    return _SPACE


def _find_word_boundaries(
    code_points: np.ndarray, char_classes: np.ndarray, hard_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask that is True at each word start and at the end. Words never cross `hard_boundaries`."""
    word_boundaries = hard_boundaries.copy()
    word_boundaries[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before a word. If it is a plain space, attach it to that word.
    last_spaces = np.flatnonzero(
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~hard_boundaries[1:-1]
    )
    word_boundaries[last_spaces] = True
    word_boundaries[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero(word_boundaries[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~hard_boundaries[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        word_boundaries[matches + 1] = False
        word_boundaries[matches + 1 + len(suffix)] = True
    return word_boundaries
