"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_type(location)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._reserved: set[str] = set()
        self.location: str = self._files.makeQualified(hadoop_path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of a file or subdirectory."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(name))
        )

    def size(self, name: str) -> int:
        """Return the total size in bytes of a file or directory tree."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def make(self, name: str) -> str:
        """Create a subdirectory if it does not exist, and return its path."""
        self._files.mkdirs(self._entry(name))
        return self.path(name)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.tmp"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self.path(name))

    def move(self, name: str, destination: str) -> None:
        """Move a file or subdirectory. Raises ``FileExistsError`` if ``destination`` already exists."""
        target = self._path_type(destination)
        if self._files.exists(target):
            raise FileExistsError(destination)
        if not self._files.rename(self._entry(name), target):
            raise OSError(f"could not move {self.path(name)} to {destination}")

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique subdirectory name that will not collide with other writers."""
        name = f"{prefix}-{uuid4().hex[:12]}"
        self._reserved.add(name)
        return name

    def release(self, name: str) -> None:
        """Delete a path at or under a subdirectory reserved by this instance. Other paths are ignored."""
        if name.partition("/")[0] in self._reserved:
            self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._path_type(self.path(name))
