"""An array and a priority queue that spill to disk when they exceed a task's memory budget."""

from collections import deque
from dataclasses import dataclass

import numpy as np

from quayside.llm.flat_files import SpillFile

_RESIDENT_BYTES_PER_RECORD = 128


@dataclass(frozen=True)
class Workspace:
    """A task's spill directory and batch size in records."""

    folder: str
    batch: int = 1 << 17

    @property
    def resident_bytes(self) -> int:
        """The memory budget of a single array or queue, in bytes."""
        return self.batch * _RESIDENT_BYTES_PER_RECORD


class SpillingArray:
    """An append-only buffer that can spill to disk. Call `finish` to read it as an array."""

    def __init__(self, workspace: Workspace, dtype: type | np.dtype):
        self._space, self._dtype = workspace, dtype
        self._held = bytearray()
        self._file: SpillFile | None = None

    def append(self, values: np.ndarray) -> None:
        self._held += values.astype(self._dtype, copy=False).tobytes()
        if self._file or len(self._held) > self._space.resident_bytes:
            self._file = self._file or SpillFile(self._space.folder)
            self._file.write(self._held)
            self._held = bytearray()

    def finish(self) -> np.ndarray:
        return (
            self._file.into_array(self._dtype)
            if self._file
            else np.frombuffer(self._held, self._dtype)
        )


class SpillingQueue:
    """A stable priority queue of integer records, which are pushed and popped in sorted runs.

    A run has one row per field and one column per record; the first row holds the keys.
    """

    def __init__(self, workspace: Workspace, dtype: type):
        self._space, self._dtype = workspace, dtype
        #: The remaining records of each run and its memory usage in bytes, oldest first.
        self._runs: deque[tuple[np.ndarray, int]] = deque()

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, *fields: np.ndarray, ahead: bool = False) -> None:
        """Add records already sorted by key. They follow queued records with the same key unless `ahead` is set."""
        run = np.array(fields, self._dtype)
        if not run.size:
            return
        entry = run, run.nbytes
        if (
            run.nbytes + sum(memory_bytes for _, memory_bytes in self._runs)
            > self._space.resident_bytes
        ):
            spill_file = SpillFile(self._space.folder)
            spill_file.write(run.tobytes())
            entry = spill_file.into_array(self._dtype).reshape(run.shape), 0
        self._runs.insert(0 if ahead else len(self._runs), entry)

    def pop(self) -> np.ndarray:
        """Remove and return the records with the smallest keys as one non-empty run of at most about two batches."""
        counts = self._first_batch()
        merged = np.concatenate(
            [run[:, :count] for (run, _), count in zip(self._runs, counts)], axis=1
        )
        remaining = (
            (run[:, count:], memory_bytes)
            for (run, memory_bytes), count in zip(self._runs, counts)
        )
        self._runs = deque(entry for entry in remaining if entry[0].size)
        return merged.take(np.argsort(merged[0], kind="stable"), axis=1).astype(
            np.int64
        )

    def _first_batch(self) -> np.ndarray:
        """Return how many records to pop from each run, choosing the cutoff key from evenly spaced samples of all runs."""
        batch_size = self._space.batch
        keys = [run[0] for run, _ in self._runs]
        stride = -(-batch_size // len(keys))
        sampled_keys = np.sort(
            np.concatenate(
                [run[stride - 1 : stride * len(keys) : stride] for run in keys]
            )
        )
        if len(sampled_keys) < len(keys):
            return np.array([len(run) for run in keys])
        cutoff_key = sampled_keys[len(keys) - 1]
        lower_bounds, upper_bounds = (
            np.array([run.searchsorted(cutoff_key, side) for run in keys])
            for side in ("left", "right")
        )
        cumulative_ties = np.minimum(
            np.cumsum(upper_bounds - lower_bounds),
            max(batch_size - lower_bounds.sum(), 1),
        )
        return lower_bounds + np.diff(cumulative_ties, prepend=0)
