"""File system operations that Spark's readers and writers do not provide.

These use the session's Hadoop FileSystem API, so they support any location Spark can read.
"""

import hashlib
import os
import uuid
from collections.abc import Iterator
from contextlib import closing
from typing import Any

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location in every process."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Join the paths in the JVM so the listing takes one Py4J call instead of three per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._hadoop_path)
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def files(self) -> Iterator[tuple[str, int]]:
        """Recursively yield the URI and modification time (ms) of each file, including empty files.

        Entries that Spark's readers treat as hidden are skipped.
        """
        for status in self._fs.listStatus(self._hadoop_path):
            uri = status.getPath().toString()
            if uri.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                yield from Location(self.spark, uri).files()
            else:
                yield uri, status.getModificationTime()

    def parts(self) -> list[str]:
        """List this file's URI, or a directory's file URIs sorted by length then name so 9 precedes 10."""
        if not self._fs.isDirectory(self._hadoop_path):
            return [self.uri]
        return sorted((uri for uri, _ in self.files()), key=lambda uri: (len(uri), uri))

    def read_bytes(self) -> bytes:
        with closing(self._fs.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def sha256(self) -> str:
        """Return the SHA-256 checksum of the concatenated `parts`.

        SHA-256 cannot be computed in parallel, so the files are streamed in constant memory. Locally
        mounted files are hashed in a single Spark task. Python workers cannot open other Hadoop file
        systems, so files on those are hashed in the driver JVM.
        """

        def compute_checksum(paths: list[str]) -> str:
            digest = hashlib.sha256()
            for path in paths:
                with open(path, "rb") as stream:
                    while chunk := stream.read(1 << 20):
                        digest.update(chunk)
            return digest.hexdigest()

        if not self.uri.startswith("file:"):
            return self._sha256_in_jvm()
        local_paths = [uri.removeprefix("file:") for uri in self.parts()]
        return (
            self.spark.sparkContext.parallelize([local_paths], 1)
            .map(compute_checksum)
            .collect()[0]
        )

    def _sha256_in_jvm(self) -> str:
        digest_utils = self._java("org.apache.commons.codec.digest.DigestUtils")
        digest = digest_utils.getSha256Digest()
        for uri in self.parts():
            with closing(
                self._fs.open(self._java("org.apache.hadoop.fs.Path")(uri))
            ) as stream:
                digest_utils.updateDigest(digest, stream)
        return digest.digest().hex()

    def create(self, content: bytes) -> None:
        """Create the file atomically, so readers never see a partial write. If two writers race, one fails.

        This guarantee holds on mounted file systems, where a hard link cannot overwrite a file, and
        on stores such as HDFS, where a rename cannot overwrite one.
        """
        temp_file = Location(
            self.spark, f"{self.uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        )
        with closing(self._fs.create(temp_file._hadoop_path, False)) as stream:
            stream.write(bytearray(content))
        try:
            if self.uri.startswith("file:"):
                os.link(
                    temp_file.uri.removeprefix("file:"), self.uri.removeprefix("file:")
                )
            elif self.exists() or not self._fs.rename(
                temp_file._hadoop_path, self._hadoop_path
            ):
                raise FileExistsError(self.path)
        finally:
            self._fs.delete(temp_file._hadoop_path, False)

    def _java(self, class_name: str) -> Any:
        return getattr(self.spark._jvm, class_name)


class ManagedFolder(Location):
    """A uniquely named temporary directory, deleted by `remove` or on exit. Other locations cannot be removed."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._hadoop_path)
        self._fs.delete(self._hadoop_path, True)
