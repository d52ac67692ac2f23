"""File utilities for any file system that Spark can read."""

from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_BYTE_ORDER_MARK = "\ufeff"


class Storage:
    """Wraps the Hadoop FileSystem of `location` for metadata files and directory renames."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` exists and is a file."""
        return (
            self.exists(path) and self._files.getFileStatus(self._path(path)).isFile()
        )

    def holds_data(self, path: str) -> bool:
        """Return whether Spark would find a data file at or under `path`."""
        return (
            self.exists(path)
            and next(self._data_files(self._path(path)), None) is not None
        )

    def highest_number(self, directory: str) -> int:
        """Return the largest numeric entry name in `directory`, or 0 if there is none."""
        return max(
            (int(name) for name in self.names(directory) if name.isdigit()), default=0
        )

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in `directory`, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._files.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under `path`."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def make_folder(self, directory: str) -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(directory))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def first_line(self, path: str) -> str:
        """Read the first non-blank line of a file or directory of part files, compressed or not."""
        io = self._jvm.java.io
        codecs = self._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            self._settings
        )
        for file in self._data_files(self._path(path)):
            stream = self._files.open(file)
            if codec := codecs.getCodec(file):
                stream = codec.createInputStream(stream)
            with closing(
                io.BufferedReader(io.InputStreamReader(stream, "UTF-8"))
            ) as reader:
                for line in iter(reader.readLine, None):
                    if (text := line.removeprefix(_BYTE_ORDER_MARK)).strip():
                        return text
        return ""

    def write_text(self, path: str, text: str) -> None:
        """Create a small UTF-8 file, failing if it already exists."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def try_rename(self, source: str, target: str) -> bool:
        """Rename `source` to `target` and return whether the file system reported success."""
        return self._files.rename(self._path(source), self._path(target))

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self.try_rename(source, target):
            raise OSError(f"cannot rename {source} to {target}")

    def discard_at_exit(self, temp_dir: str) -> None:
        """Register a temporary directory created by this application for deletion on exit."""
        self._files.deleteOnExit(self._path(temp_dir))

    def discard(self, temp_dir: str) -> None:
        """Immediately delete a directory registered with `discard_at_exit`; ignore other paths."""
        if self._files.cancelDeleteOnExit(self._path(temp_dir)):
            self.remove(temp_dir)

    def remove(self, owned_dir: str) -> None:
        """Recursively delete a directory that the caller named and wrote in this application."""
        self._files.delete(self._path(owned_dir), True)

    def _data_files(self, path: JavaObject) -> Iterator[JavaObject]:
        """Yield the files at or under `path`, skipping hidden entries as Spark does."""
        for entry in self._files.listStatus(path):
            child = entry.getPath()
            if not child.getName().startswith(("_", ".")):
                yield from self._data_files(child) if entry.isDirectory() else [child]
