"""File operations for table storage on any file system that Spark can write to."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a local disk. Names are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def _resolve(self, name: str):
        return self._hadoop_path(self / name)

    def local_path(self) -> str | None:
        """Return the folder's path on a local or mounted disk, or None on other file systems."""
        if self._fs.getUri().getScheme() != "file":
            return None
        return self._fs.makeQualified(self._hadoop_path(self.path)).toUri().getPath()

    def allows_unicode_names(self) -> bool:
        """Return True unless the folder is local and the JVM was started without a UTF-8 locale."""
        if not self.local_path():
            return True
        return self._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._resolve(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match ``pattern``."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._resolve(pattern)) or []
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def any_file(self, name: str, suffix: str) -> str | None:
        """Return the full path of any file under ``name`` that ends in ``suffix``, or None."""
        files = self._fs.listFiles(self._resolve(name), True)
        while files.hasNext():
            if (path := files.next().getPath().toString()).endswith(suffix):
                return path
        return None

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._resolve(name))

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not exist yet."""
        if self.exists(target):
            raise FileExistsError(self / target)
        if not self._fs.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"Cannot move {self / source} to {self / target}")

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small file, which must not exist yet."""
        stream = self._fs.create(self._resolve(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subfolder and delete the subfolder on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._fs.delete(self._resolve(name), True)
