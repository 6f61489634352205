"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, uri: str):
    """Return the Hadoop file system and fully qualified path for ``uri``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(uri))
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(path)


def get_path_fingerprint(spark: SparkSession, uri: str) -> tuple:
    """Return a fingerprint that changes when a file is rewritten or a directory gains an entry."""
    fs, path = resolve_hadoop_path(spark, uri)
    statuses = fs.globStatus(path) or ()
    return tuple((status.getModificationTime(), status.getLen()) for status in statuses)


class Folder:
    def __init__(self, spark: SparkSession, uri: str):
        self._system, self._root = resolve_hadoop_path(spark, uri)
        self.address = self._root.toString()

    def names(self, subdir: str = ".") -> list[str]:
        """List the entries of a subdirectory, or return an empty list if it does not exist."""
        path = self._root.suffix(f"/{subdir}")
        if not self._system.exists(path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(path)
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._root.suffix(f"/{name}"))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._system.getContentSummary(self._root.suffix(f"/{name}")).getLength()

    def read(self, name: str) -> str:
        stream = self._system.open(self._root.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        target_path = self._root.suffix(f"/{name}")
        temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, target_path):
            raise FileExistsError(f"Another job wrote {self.address}/{name} first")
