"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._store = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._store.exists(self._path(path))

    def has_partitions(self, folder: str) -> bool:
        entries = self._store.listStatus(self._path(folder))
        return any("=" in entry.getPath().getName() for entry in entries)

    def children(self, folder: str) -> list[str]:
        """Return the paths directly under ``folder``, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        entries = self._store.listStatus(self._path(folder))
        return [f"{folder}/{entry.getPath().getName()}" for entry in entries]

    def read_text(self, path: str) -> str:
        stream = self._store.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        stream = self._store.create(self._path(path))
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Use only on paths the caller has just created."""
        self._store.delete(self._path(path), True)
