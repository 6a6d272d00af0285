"""Hadoop FileSystem helpers for small control files on HDFS, object stores or local disk."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder of small files, such as commit markers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the folder's fully qualified URI."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def move_to(self, path: str) -> None:
        """Move the folder within its file system. The target ``path`` must not exist."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Cannot move {self.uri()} to {path}")

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read(self, name: str) -> bytes:
        """Read a file's contents as bytes."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes = b"") -> bool:
        """Write a file atomically via a rename. Return False if it already exists."""
        target = self._hadoop_path(self._path, name)
        if self._files.exists(target):
            return False
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        return self._files.rename(temp_path, target)


class ScratchFolder(Folder):
    """A uniquely named temporary folder, deleted on application exit or by :meth:`discard`."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/scratch-{uuid4().hex}"
        super().__init__(spark, self.path)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        """Delete the folder immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
