import tracemalloc
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm.induced_sort import SENTINEL, iter_sorted_suffixes
from quayside.llm.spilling import SpillingQueue, Workspace

STRINGS = st.builds(
    lambda pattern, repeats: pattern * repeats,
    st.lists(st.integers(1, 3), max_size=25),
    st.integers(1, 4),
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("spill")


@settings(max_examples=80, deadline=None, database=None)
@given(strings=st.lists(STRINGS, max_size=5), batch=st.sampled_from([2, 9, 1000]))
def test_suffix_order_and_lcp_match_naive_sort(folder, strings, batch):
    text = [
        symbol for string in strings + strings[:1] for symbol in (*string, SENTINEL)
    ]
    suffixes = {
        start: text[start : text.index(SENTINEL, start)]
        for start, symbol in enumerate(text)
        if symbol
    }
    batches = list(
        iter_sorted_suffixes(np.array(text, np.uint16), Workspace(str(folder), batch))
    )

    positions = [
        position for batch_positions, _ in batches for position in batch_positions
    ]
    expected = sorted(suffixes.values(), reverse=True)
    assert (
        sorted(positions) == list(suffixes)
        and [suffixes[position] for position in positions] == expected
    )
    expected_lcp = [len(commonprefix(pair)) for pair in zip([[], *expected], expected)]
    assert [length for _, lengths in batches for length in lengths] == expected_lcp


def test_queue_order_is_stable_across_spilled_runs(folder):
    keys = np.sort(np.random.default_rng(0).integers(0, 5, (20, 50)))
    queue = SpillingQueue(Workspace(str(folder), 8), np.int32)
    popped = []
    for run, run_keys in enumerate(keys):
        queue.push(run_keys, 50 * run + np.arange(50))
    while queue:
        popped.append(queue.pop())
    assert max(batch.shape[1] for batch in popped) <= 2 * (8 + len(keys))
    assert (
        np.concatenate(popped, axis=1)[1].tolist()
        == np.argsort(keys.ravel(), kind="stable").tolist()
    )


@pytest.mark.parametrize("alphabet", [1, 4])
def test_peak_memory_stays_below_suffix_array_size_for_large_text(folder, alphabet):
    text = (
        np.random.default_rng(0).integers(1, alphabet + 1, 1_000_000).astype(np.uint16)
    )
    text[199::200] = SENTINEL
    tracemalloc.start()
    try:
        count = sum(
            len(positions)
            for positions, _ in iter_sorted_suffixes(text, Workspace(str(folder), 4096))
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert count == np.count_nonzero(text) and peak < 8 * len(text)
    assert not list(folder.iterdir())
