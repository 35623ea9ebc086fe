"""Flat files of fixed-width integers that tasks write to and read from shared storage."""

import os
from urllib.parse import urlsplit

import numpy as np
import pyarrow as pa
from pyarrow import fs


def create(location: str) -> pa.NativeFile:
    """Open a new file for writing at the given path or URI."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(os.path.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def map_file(location: str, dtype: np.dtype | str) -> np.ndarray:
    """Return the file as a read-only array, memory-mapped if locally mounted and downloaded otherwise."""
    filesystem, path = _resolve_filesystem(location)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    with pa.memory_map(path) if is_local else filesystem.open_input_file(path) as file:
        return np.frombuffer(file.read_buffer() if file.size() else b"", dtype)


class SpillFile:
    """A uniquely named, write-once temporary file. Once mapped, its data lasts only as long as the mapping."""

    def __init__(self, folder: str):
        self._location = f"{folder}/spill-{os.urandom(16).hex()}"
        self._stream = create(self._location)

    def write(self, data: bytes | bytearray) -> None:
        self._stream.write(data)

    def into_array(self, dtype: np.dtype) -> np.ndarray:
        self._stream.close()
        values = map_file(self._location, dtype)
        filesystem, path = _resolve_filesystem(self._location)
        filesystem.delete_file(path)
        return values


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    if urlsplit(location).scheme in ("", "file"):
        return fs.LocalFileSystem(), os.path.abspath(location.removeprefix("file:"))
    return fs.FileSystem.from_uri(location.replace("s3a://", "s3://", 1))
