"""File system operations that Spark's readers and writers do not provide.

The driver can access any Hadoop file system through its JVM. Python workers have no JVM, so they
read through Arrow, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import io
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import closing, contextmanager
from posixpath import basename
from secrets import token_hex
from typing import BinaryIO, NamedTuple

import pyarrow.fs
from pyspark.sql import SparkSession

_RUN_ID = token_hex(8)


def literal_path(path: str) -> str:
    """Escape glob characters in ``path`` so that readers treat it literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{_RUN_ID}{token_hex(8)}"


def is_hidden(name: str) -> bool:
    """Return whether readers skip a file or directory with this name."""
    return name.startswith(("_", "."))


class FileStatus(NamedTuple):
    """File or directory metadata, with the modification time in epoch milliseconds."""

    path: str
    is_file: bool
    size: int
    modified: int


class ReadableFiles(ABC):
    """Interface for listing and reading files. All methods take full paths."""

    @abstractmethod
    def children(self, path: str) -> Iterator[FileStatus]:
        """Yield the direct children of a directory, or the file itself if ``path`` is a file."""

    @abstractmethod
    def _open(self, path: str) -> BinaryIO:
        """Open a file as a raw byte stream."""

    def walk(self, path: str) -> Iterator[FileStatus]:
        """Recursively yield every file at or under ``path``, including hidden and empty files."""
        for child in self.children(path):
            yield from [child] if child.is_file else self.walk(child.path)

    def data_files(self, path: str) -> Iterator[str]:
        """Yield the paths of visible, non-empty files at or directly under ``path``."""
        for child in self.children(path):
            if child.is_file and child.size and not is_hidden(basename(child.path)):
                yield child.path

    def lines(self, path: str) -> Iterator[str]:
        """Lazily yield the lines of a UTF-8 file, preserving line endings."""
        with io.TextIOWrapper(
            self._open(path), "utf-8-sig", "replace", newline=""
        ) as reader:
            yield from reader


class ArrowFiles(ReadableFiles):
    """Arrow reader for the file system of the absolute path ``root``, usable in Python workers."""

    def __init__(self, root: str):
        self._origin = re.match("[^:]+:(//[^/]*)?", root)[0]
        uri = re.sub("^s3[an]:", "s3:", self._origin)
        self._arrow, base_path = pyarrow.fs.FileSystem.from_uri(f"{uri}/")
        self._top = base_path.rstrip("/")

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return (
            self._arrow.get_file_info(self._own(path)).type
            != pyarrow.fs.FileType.NotFound
        )

    def children(self, path: str) -> Iterator[FileStatus]:
        file_infos = [self._arrow.get_file_info(self._own(path))]
        if not file_infos[0].is_file:
            file_infos = self._arrow.get_file_info(
                pyarrow.fs.FileSelector(self._own(path))
            )
        for info in file_infos:
            full_path = self._origin + info.path.removeprefix(self._top)
            yield FileStatus(
                full_path, info.is_file, info.size or 0, (info.mtime_ns or 0) // 10**6
            )

    def _open(self, path: str) -> BinaryIO:
        return self._arrow.open_input_stream(self._own(path), compression=None)

    def _own(self, path: str) -> str:
        return self._top + path.removeprefix(self._origin)


class _JavaStream(io.RawIOBase):
    def __init__(self, stream):
        self._stream = stream

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = self._stream.readNBytes(len(buffer))
        buffer[: len(content)] = content
        return len(content)

    def close(self) -> None:
        self._stream.close()
        super().close()


class FileSystem(ReadableFiles):
    """Wrapper for the Hadoop file system of ``root``, using the session's configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._hadoop = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._hadoop.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def absolute(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def depth(self, path: str) -> int:
        """Return the depth of ``path`` below the file system root."""
        return self._hadoop.makeQualified(self._path(path)).depth()

    def glob(self, pattern: str) -> list[str]:
        """Return all paths matching ``pattern``, transferred from the JVM in a single call."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def names(self, directory: str, prefix: str = "") -> list[str]:
        """List the names directly under ``directory`` that start with ``prefix``."""
        return list(
            map(basename, self.glob(literal_path(f"{directory}/{prefix}") + "*"))
        )

    def children(self, path: str) -> Iterator[FileStatus]:
        for status in self._hadoop.listStatus(self._path(path)):
            full_path = status.getPath().toString()
            modified_ms = status.getModificationTime()
            yield FileStatus(full_path, status.isFile(), status.getLen(), modified_ms)

    def _open(self, path: str) -> BinaryIO:
        return _JavaStream(self._hadoop.open(self._path(path)))

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file. Fails if it already exists."""
        self.write_bytes(path, text.encode("utf-8"))

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a small file. Fails if it already exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. Fails if ``target`` already exists."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(target)
        self._hadoop.mkdirs(destination.getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"Could not move {source} to {target}")

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a unique hidden staging path under ``parent`` and delete it on exit."""
        path = f"{parent}/{make_unique_name('_staging')}"
        try:
            yield path
        finally:
            self.remove_own(path)

    def remove_own(self, path: str) -> None:
        """Delete a directory named by ``make_unique_name`` in this run. Rejects any other path."""
        if not re.fullmatch(rf".*_{_RUN_ID}[0-9a-f]{{16}}", basename(path)):
            raise ValueError(f"{path} was not made by this run")
        self._hadoop.delete(self._path(path), True)
