"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its affixes, character n-grams and lexicon memberships. Each document has only
one label, so code-switched training text is synthesised by splicing runs of words from different
documents; feature weights and transitions are learned from it jointly. The model has a fixed size,
and inference is a single scan with no shuffle.
"""

import io
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.filesystem import Location
from quayside.llm import arrays
from quayside.llm.crf import forward_backward, label_posteriors

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NUM_HASHED_FEATURES = 1 << 17
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4
_LEXICON_WORDS = 500
_MEAN_RUN_WORDS = 16
_SEQUENCE_WORDS = 64
_BATCH_WORDS = 64 * _SEQUENCE_WORDS
# Each word sums dozens of feature weights but only one transition, so transitions need a higher learning rate.
_LEARNING_RATES = 0.1, 1.0
_SCORE_BATCH_SIZE = 16 << 20
# Tokenization and feature extraction use up to 150 bytes per character, so each slice is processed in chunks.
_CHARACTERS_AT_ONCE = 1 << 17
_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: int, end: int, lang: string>>"
_NO_WORD, _MARK_FLAG = 0, 1 << 21


class Words(NamedTuple):
    """A tokenized batch of texts. Words are lower-cased runs of letters and their combining marks."""

    #: The vocabulary (distinct words) as a ragged array of code points.
    letters: np.ndarray
    letter_offsets: np.ndarray
    #: Each token's vocabulary id and its span in the source text.
    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    #: Offsets delimiting the tokens of each text.
    offsets: np.ndarray


@dataclass
class LanguageModel:
    """A fitted CRF. `weights` has one row per hashed feature, followed by one per lexicon."""

    languages: list[str]
    lexicons: list[np.ndarray]
    weights: np.ndarray
    transitions: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return `lang_pred`, `score` and `spans` for each text."""
        words = _words(texts)
        posteriors = label_posteriors(
            self._scores(words), words.ids, words.offsets, self.transitions
        )

        lengths = np.diff(words.offsets)
        label_names = pa.array([*self.languages, UNDETERMINED])
        mean_posteriors = (
            arrays.row_sums(posteriors, words.offsets, np.float64)
            / np.maximum(lengths, 1)[:, None]
        )
        labels = posteriors.argmax(axis=1)
        span_starts = np.flatnonzero(
            arrays.run_start_mask(arrays.row_indices(lengths), labels)
        )
        spans = arrays.to_struct_array(
            start=words.starts[span_starts],
            end=words.ends[np.append(span_starts, len(labels))[1:] - 1],
            lang=label_names.take(labels[span_starts]),
        )
        return arrays.to_struct_array(
            lang_pred=label_names.take(
                np.where(
                    lengths > 0, mean_posteriors.argmax(axis=1), len(self.languages)
                )
            ),
            score=mean_posteriors.max(axis=1).clip(0, 1).round(4),
            spans=arrays.to_list_array(
                spans, np.searchsorted(span_starts, words.offsets)
            ),
        )

    def _scores(self, words: Words) -> np.ndarray:
        """Return the emission scores (summed feature weights) of each distinct word."""
        lengths = np.diff(words.letter_offsets)
        scores = np.empty((len(lengths), len(self.languages)), self.weights.dtype)
        for chunk in arrays.bounded_slices(lengths, _CHARACTERS_AT_ONCE):
            letters = words.letters[
                words.letter_offsets[chunk.start] : words.letter_offsets[chunk.stop]
            ]
            features, feature_offsets = _extract_features(
                letters, arrays.lengths_to_offsets(lengths[chunk]), self.lexicons
            )
            scores[chunk] = arrays.row_sums(
                self.weights.take(features, axis=0), feature_offsets
            )
        return scores


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    sample_documents: int = 4000,
    passage_chars: int = 600,
    updates: int = 150,
) -> LanguageModel:
    """Fit a model on the `text` and `lang` of a bounded, deterministic sample of `labelled_docs`.

    Samples at most `sample_documents` documents, balanced across languages, and collects only one
    passage of `passage_chars` characters from a random offset in each. Training runs `updates` AdaGrad
    steps on the conditional log-likelihood. Rows with a null `lang` or no letters are ignored, and
    passages are deduplicated. If no rows remain, the model has no languages. Raises `ValueError` if
    there are more than `MAX_LANGUAGES` labels.
    """
    sample = _sample_passages(labelled_docs, sample_documents, passage_chars)
    languages = sorted({language for language, _ in sample})
    words = _words(pa.array([passage for _, passage in sample], pa.string()))
    labels = np.repeat(
        [languages.index(language) for language, _ in sample], np.diff(words.offsets)
    )

    hashes = arrays.hash_rows(words.letters, words.letter_offsets)
    model = LanguageModel(
        languages,
        [
            hashes[_most_frequent_ids(words.ids[labels == label])]
            for label in range(len(languages))
        ],
        np.zeros((_NUM_HASHED_FEATURES + len(languages), len(languages)), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )
    if len(labels):
        _train(model, words, labels, updates)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Label every word of each full text and return `doc_id`, `lang_pred`, `score` and `spans`.

    `lang_pred` is the language with the largest expected fraction of words, with ties broken by name,
    and `score` is that fraction. `spans` are runs of words with the same most likely `lang`, from
    `start` to `end` (exclusive) in code points. The result is `und` with score 0 if the text is null or
    has no letters, or if the model has no languages. Predictions depend only on the text, so null ids
    and duplicate rows pass through. Other columns are dropped.
    """
    return docs.select("doc_id", _predict_language(model).alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows with a language score of at least `min_score` (> 0), keeping all columns.

    A model with no languages cannot score texts, so all rows whose text contains a letter are kept.
    """
    return docs.filter(
        _predict_language(model)["score"] >= min_score
        if model.languages
        else _has_letter()
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to a new NumPy archive so that it can be reused on unlabelled corpora."""
    buffer = io.BytesIO()
    fields = {
        "languages": np.array(model.languages, str),
        "weights": model.weights,
        "transitions": model.transitions,
    }
    np.savez_compressed(
        buffer,
        **fields,
        **{f"lexicon_{label}": lexicon for label, lexicon in enumerate(model.lexicons)},
    )
    Location(spark, path).create(buffer.getvalue())


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by `save_language_model`."""
    with np.load(io.BytesIO(Location(spark, path).read_bytes())) as archive:
        languages = archive["languages"].tolist()
        lexicons = [archive[f"lexicon_{label}"] for label in range(len(languages))]
        return LanguageModel(
            languages, lexicons, archive["weights"], archive["transitions"]
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
            StructType.fromDDL(_PREDICTION_SCHEMA)
        )
    slice_bytes = _SCORE_BATCH_SIZE // max(len(model.languages), 4)
    return arrays.map_texts(
        model.predict, F.col("text"), _PREDICTION_SCHEMA, slice_bytes
    )


def _sample_passages(
    labelled_docs: DataFrame, documents: int, passage_chars: int
) -> list[tuple[str, str]]:
    valid_docs = labelled_docs.filter(F.col("lang").isNotNull() & _has_letter())
    lang_counts = dict(
        valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"There are more than {MAX_LANGUAGES} different values of lang."
        )
    if not lang_counts:
        return []
    # A uniform hash scaled by the language's document count approximates a random rank within that language.
    doc_count = F.create_map(
        *(F.lit(part) for entry in lang_counts.items() for part in entry)
    )[F.col("lang")]
    rank = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) / (1 << 52) * doc_count
    start = 1 + F.pmod(
        F.hash("text"), F.greatest(F.length("text") - passage_chars + 1, F.lit(1))
    )
    passage = F.make_valid_utf8(F.substring("text", start, passage_chars))
    sampled = valid_docs.select(
        rank.alias("place"), "lang", passage.alias("passage")
    ).filter(F.col("place") < documents)
    return sorted(
        {
            (row.lang, row.passage)
            for row in sampled.orderBy(*sampled.columns).limit(documents).collect()
        }
    )


def _train(
    model: LanguageModel, words: Words, labels: np.ndarray, updates: int
) -> None:
    features, feature_offsets = _extract_features(
        words.letters, words.letter_offsets, model.lexicons
    )
    parameters = model.weights, model.transitions
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _, batch in zip(range(updates), _iter_shuffled_batches(len(labels))):
        ids = words.ids[batch]
        targets = np.eye(len(model.languages), dtype=np.float32)[labels[batch]]
        offsets = np.append(np.arange(0, len(batch), _SEQUENCE_WORDS), len(batch))
        counts = feature_offsets[ids + 1] - feature_offsets[ids]
        active_features = features[arrays.concat_ranges(feature_offsets[ids], counts)]
        scores = arrays.row_sums(
            model.weights.take(active_features, axis=0),
            arrays.lengths_to_offsets(counts),
        )
        posteriors, expected_transitions = forward_backward(
            scores, offsets, model.transitions
        )

        errors = (targets - posteriors).T
        transition_ends = np.flatnonzero(np.arange(len(batch)) % _SEQUENCE_WORDS)
        gradients = (
            np.stack(
                [
                    np.bincount(
                        active_features, np.repeat(error, counts), len(model.weights)
                    )
                    for error in errors
                ],
                1,
            ),
            targets[transition_ends - 1].T @ targets[transition_ends]
            - expected_transitions,
        )
        for parameter, accumulator, gradient, learning_rate in zip(
            parameters, accumulators, gradients, _LEARNING_RATES
        ):
            accumulator += gradient**2
            parameter += learning_rate * gradient / np.sqrt(accumulator)


def _iter_shuffled_batches(num_tokens: int) -> Iterator[np.ndarray]:
    """Yield batches of token indices indefinitely, shuffling random-length runs of the sample each epoch."""
    rng = np.random.default_rng(0)
    while True:
        boundaries = np.union1d(
            [0, num_tokens],
            np.flatnonzero(rng.random(num_tokens) < 1 / _MEAN_RUN_WORDS),
        )
        order = rng.permutation(len(boundaries) - 1)
        shuffled_indices = arrays.concat_ranges(
            boundaries[order], np.diff(boundaries)[order]
        )
        yield from np.array_split(shuffled_indices, -(-num_tokens // _BATCH_WORDS))


def _most_frequent_ids(ids: np.ndarray) -> np.ndarray:
    unique_ids, counts = np.unique(ids, return_counts=True)
    top_indices = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    return unique_ids[top_indices[counts[top_indices] > 1]]


def _encode_word_character(character: str) -> int:
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        ord(character) | _MARK_FLAG
        if unicodedata.category(character)[0] == "M"
        else _NO_WORD
    )


def _words(texts: pa.Array) -> Words:
    char_map = arrays.CachedCharacterMap(_encode_word_character)
    chunks = list(
        arrays.bounded_slices(arrays.byte_lengths(texts), _CHARACTERS_AT_ONCE)
    ) or [slice(0)]
    token_chunks, *metadata_chunks = zip(
        *(_tokenize_words(texts[chunk], char_map) for chunk in chunks)
    )
    starts, ends, counts = map(np.concatenate, metadata_chunks)
    # Concatenation merges the chunks' dictionaries, keeping words in order of first occurrence.
    tokens = pa.concat_arrays(token_chunks)
    letters, letter_offsets = arrays.flatten_bytes(tokens.dictionary)
    offsets = arrays.lengths_to_offsets(counts)
    return Words(
        letters.view(np.int32),
        letter_offsets // 4,
        tokens.indices.to_numpy(),
        starts,
        ends,
        offsets,
    )


def _tokenize_words(
    texts: pa.Array, char_map: arrays.CachedCharacterMap
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return dictionary-encoded tokens, their start and end offsets in each text, and token counts per text."""
    code_points, text_offsets = arrays.flatten_code_points(texts)
    char_codes = char_map(code_points)
    is_boundary = np.append(arrays.run_start_mask(char_codes != _NO_WORD), True)
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(
        np.logical_or.reduceat(
            (char_codes != _NO_WORD) & (char_codes < _MARK_FLAG), boundaries[:-1]
        )
    )

    tokens = (
        arrays.to_binary_array(char_codes.view(np.uint8), 4 * boundaries)
        .take(word_runs)
        .dictionary_encode()
    )
    counts = np.diff(np.searchsorted(boundaries[word_runs], text_offsets))
    text_starts = np.repeat(text_offsets[:-1], counts)
    starts = boundaries[word_runs] - text_starts
    ends = boundaries[word_runs + 1] - text_starts
    return tokens, starts.astype(np.int32), ends.astype(np.int32), counts


def _extract_features(
    letters: np.ndarray, offsets: np.ndarray, lexicons: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's active feature indices (rows of the weight matrix) as a ragged array."""
    lengths = np.diff(offsets)
    letter_to_word = arrays.row_indices(lengths).astype(np.int32)
    remaining_letters = offsets[letter_to_word + 1] - np.arange(len(letters))
    word_ids, features = [], []

    ngram_hashes = np.zeros(len(letters), np.uint64)
    for size in range(1, _MAX_AFFIX_LENGTH + 1):
        ngram_hashes = arrays.mix64(
            ngram_hashes + np.roll(letters, 1 - size).astype(np.uint64)
        )
        ngram_starts = np.flatnonzero(
            (remaining_letters >= size) & (size <= _MAX_NGRAM_LENGTH)
        )
        prefix_starts = offsets[:-1][lengths >= size]
        suffix_starts = offsets[1:][lengths >= size] - size
        # Each feature type uses different bits of the same hash.
        for feature_type, starts in enumerate(
            (ngram_starts, prefix_starts, suffix_starts)
        ):
            word_ids.append(letter_to_word[starts])
            features.append(
                (
                    ngram_hashes[starts] >> 20 * feature_type & _NUM_HASHED_FEATURES - 1
                ).astype(np.int32)
            )

    word_hashes = arrays.hash_rows(letters, offsets)
    for label, lexicon in enumerate(lexicons):
        word_ids.append(
            np.flatnonzero(pc.is_in(word_hashes, pa.array(lexicon))).astype(np.int32)
        )
        features.append(
            np.full(len(word_ids[-1]), _NUM_HASHED_FEATURES + label, np.int32)
        )
    flat_word_ids = np.concatenate(word_ids)
    sort_order = np.argsort(flat_word_ids, kind="stable")
    return np.concatenate(features)[sort_order], arrays.lengths_to_offsets(
        np.bincount(flat_word_ids, minlength=len(lengths))
    )
