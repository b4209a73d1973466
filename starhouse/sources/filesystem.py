"""File operations that the DataFrame API lacks, built on the session's Hadoop file systems."""

import os
import re
import uuid
from contextlib import ExitStack, closing
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system of ``location``, for metadata and small text I/O."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def uri(self, path: str) -> str:
        """Convert a qualified path to the URI format that Spark uses in ``_metadata.file_path``."""
        return self._path(path).toUri().toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def entries(self, directory: str) -> list[FileEntry]:
        """List ``directory``, skipping hidden names that start with ``_`` or ``.``, like Spark."""
        statuses = self._fs.listStatus(self._path(directory))
        status_iter = (statuses[index] for index in range(len(statuses)))
        all_entries = (
            FileEntry(s.getPath().toString(), s.getLen(), s.isDirectory())
            for s in status_iter
        )
        return [entry for entry in all_entries if not entry.name.startswith(("_", "."))]

    def read_text(self, path: str) -> str:
        """Read the entire contents of a small file as text."""
        return self._read(path).decode()

    def read_until(self, path: str, pattern: str) -> str:
        """Read text up to and including the first match of ``pattern``, or to EOF if none matches.

        There is no limit on how much is read. A byte order mark is stripped, and ``.gz`` files are
        decompressed, as in Spark's readers.
        """
        read_size = 1024
        while True:
            data = self._read(path, read_size)
            text = data.decode("utf-8-sig", errors="replace")
            match = re.search(pattern, text)
            if len(data) < read_size or match and match.end() < len(text):
                return text[: match.end()] if match else text
            read_size *= 8

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file without overwriting an existing one.

        If two writers race, one gets ``FileExistsError``, because both an HDFS rename and a local
        hard link fail when the target exists. Object stores offer neither guarantee.
        """
        if self.exists(path):
            raise FileExistsError(path)
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            with closing(stream):
                stream.write(text.encode())
            if self._fs.getUri().getScheme() == "file":
                os.link(
                    *(
                        self._fs.makeQualified(p).toUri().getPath()
                        for p in (temp_path, target)
                    )
                )
            else:
                self.rename(temp_path.toString(), path)
        finally:
            self._fs.delete(temp_path, False)

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            if self.exists(target):
                raise FileExistsError(target)
            raise OSError(f"could not rename {source} to {target}")

    def _read(self, path: str, max_bytes: int | None = None) -> bytes:
        with ExitStack() as stack:
            stream = stack.enter_context(closing(self._fs.open(self._path(path))))
            if path.endswith(".gz"):
                gzip_stream = getattr(self._jvm, "java.util.zip.GZIPInputStream")(
                    stream
                )
                stream = stack.enter_context(closing(gzip_stream))
            return bytes(
                stream.readNBytes(max_bytes) if max_bytes else stream.readAllBytes()
            )
