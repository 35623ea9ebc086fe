"""Tests for task memory usage in Python workers. All texts are synthetic."""

import os
import random
import string
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayside.llm import arrays, byte_level, crf, language_id
from tests.llm.support import documents

ALPHABETS = {
    "first": string.ascii_lowercase[:13],
    "second": string.ascii_lowercase[13:],
}


def generate_text(language, num_words, word_length, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=word_length))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(language, 100, 5), language)
        for doc_id, language in enumerate(ALPHABETS)
    ]
    return language_id.fit_language_model(
        documents(spark, rows, "doc_id long, text string, lang string"), updates=5
    )


@pytest.mark.parametrize(
    "words, letters", [(500, 3), (200, 9)], ids=["repeated words", "distinct words"]
)
def test_prediction_peak_memory_is_small_multiple_of_input_size(model, words, letters):
    languages = list(ALPHABETS) * 750
    texts = pa.array(
        [
            generate_text(language, words, letters, seed)
            for seed, language in enumerate(languages)
        ]
    )
    tracemalloc.start()
    try:
        predicted = model.predict(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert predicted.field("lang_pred").to_pylist() == languages
    assert peak_bytes / texts.nbytes < 16


def test_chunked_prediction_matches_unchunked(model, monkeypatch):
    mixed_texts = [
        f"{generate_text('first', 9, 2, seed)}, É {generate_text('second', seed, 30, seed)}"
        for seed in range(9)
    ]
    texts = pa.array(["", "1" * 50, *mixed_texts, "", "2" * 50])
    expected = model.predict(texts)
    monkeypatch.setattr(language_id, "_CHARACTERS_AT_ONCE", 20)
    assert model.predict(texts) == expected


def test_inference_posteriors_match_training_posteriors():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(4, 3))
    transitions = rng.normal(size=(3, 3))
    ids = rng.integers(4, size=11)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    expected, _ = crf.forward_backward(scores[ids], offsets, transitions)
    np.testing.assert_array_equal(
        crf.label_posteriors(scores, ids, offsets, transitions), expected
    )


def test_word_lookup_does_not_copy_cache():
    class WordLengthEncoder(byte_level.ByteLevelEncoder):
        def encode_words(self, words):
            return arrays.to_list_array(
                arrays.byte_lengths(words).astype(np.int32), np.arange(len(words) + 1)
            )

    encoder = WordLengthEncoder({"added_tokens": [], "model": {"vocab": {"a": 0}}})
    text = generate_text("first", 100_000, 9)
    encoder.encode(pa.array([text]))
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        token_ids = encoder.encode(pa.array([text[:19]])).to_pylist()
    finally:
        pa.set_memory_pool(default_pool)
    assert token_ids == [[9, 10]]
    assert tracking_pool.max_memory() / len(text) < 1


def test_worker_releases_freed_memory_to_os(spark):
    def get_rss_mb(pid):
        return (
            int(Path(f"/proc/{pid}/statm").read_text().split()[1])
            * os.sysconf("SC_PAGE_SIZE")
            >> 20
        )

    def allocate_memory(texts):
        baseline_mb = get_rss_mb(os.getpid())
        blocks = [pa.repeat(1, 1 << 13) for _ in range(3200)]
        return pa.array(
            [[os.getpid(), baseline_mb, sum(block.nbytes for block in blocks) >> 20]]
            * len(texts)
        )

    memory_stats_col = arrays.map_texts(allocate_memory, F.col("text"), "array<long>")
    [[(pid, baseline_mb, allocated_mb)]] = (
        documents(spark, ["text"]).coalesce(1).select(memory_stats_col).collect()
    )
    assert get_rss_mb(pid) - baseline_mb < allocated_mb / 4
