"""List directories and read and write small text files on any file system Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop FileSystem API. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def matching(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern, in sorted order."""
        depth = pattern.count("/") + 1
        paths = (status.getPath().toString() for status in self._glob(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def read_last(self, pattern: str) -> str | None:
        """Return the text of the last file by name matching a glob, or None if none match."""
        matches = self._glob(pattern)
        return self._read(matches[-1].getPath()) if matches else None

    def read(self, name: str) -> str | None:
        """Return the text of a file, or None if it does not exist."""
        path = self._hadoop_path(self._root, name)
        return self._read(path) if self._system.exists(path) else None

    def _read(self, path) -> str:
        stream = self._system.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, content: str) -> None:
        """Create a file atomically, without overwriting an existing one."""
        target_path = self._hadoop_path(self._root, name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

    def _glob(self, pattern: str):
        return self._system.globStatus(self._hadoop_path(self._root, pattern)) or []
