"""Path operations on any file system that Spark can access, using the Hadoop FileSystem API."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Files:
    """File system operations that the DataFrame API does not provide."""

    spark: SparkSession

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._locate(path)[1].toString()

    def depth(self, path: str) -> int:
        """Return the number of path components from the file system root to ``path``."""
        return self._locate(path)[1].depth()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at ``path``."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a folder."""
        fs, hadoop_path = self._locate(path)
        return fs.getFileStatus(hadoop_path).isDirectory()

    def require(self, path: str) -> str:
        """Return the qualified input path, or raise ``FileNotFoundError`` if it does not exist."""
        if not self.exists(path):
            raise FileNotFoundError(f"input not found: {path}")
        return self.qualify(path)

    def names(self, pattern: str) -> list[str]:
        """Return the basenames of the paths that match a glob pattern, in sorted order."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the basename of the last glob match, if any, without fetching the others."""
        matches = self._glob(pattern)
        return matches[-1].getPath().getName() if matches else None

    def children(self, folder: str) -> list[str]:
        """Return the names of a folder's direct children, in sorted order."""
        fs, hadoop_path = self._locate(folder)
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def walk(self, path: str) -> Iterator[tuple[str, int]]:
        """Yield the path and size of every file at or below ``path``, including hidden files."""
        fs, hadoop_path = self._locate(path)
        folders = [hadoop_path]
        while folders:
            for status in fs.listStatus(folders.pop()):
                if status.isDirectory():
                    folders.append(status.getPath())
                else:
                    yield status.getPath().toString(), status.getLen()

    def head(self, path: str, num_bytes: int) -> bytes:
        """Read the first bytes of a file, decompressing it if its extension matches a codec."""
        fs, hadoop_path = self._locate(path)
        codec_factory = getattr(
            self.spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        finally:
            stream.close()

    def read_text(self, path: str) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Create a small file atomically. Return False if the path already exists."""
        fs, hadoop_path = self._locate(path)
        _, temp_path = self._locate(f"{path}.{uuid4().hex}.pending")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
        fs.delete(temp_path, False)
        return False

    def create_folder(self, path: str) -> str:
        """Create a folder if needed and return its qualified path. Raise if it is not empty."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        if fs.listStatusIterator(hadoop_path).hasNext():
            raise FileExistsError(f"folder is not empty: {path}")
        return hadoop_path.toString()

    def new_folder(self, parent: str, prefix: str) -> ManagedFolder:
        """Create a uniquely named folder under ``parent``."""
        fs, hadoop_path = self._locate(f"{parent}/{prefix}-{uuid4().hex}")
        fs.mkdirs(hadoop_path)
        return ManagedFolder(fs, hadoop_path)

    def _glob(self, pattern: str) -> list[JavaObject]:
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def _locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(path)
        fs = hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return fs, fs.makeQualified(hadoop_path)


class ManagedFolder:
    """A folder created by this run. The library never deletes any other folder."""

    def __init__(self, system: JavaObject, hadoop_path: JavaObject) -> None:
        self._system = system
        self._target = hadoop_path
        self.path: str = hadoop_path.toString()

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._target, True)
