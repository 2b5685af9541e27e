"""Hadoop FileSystem wrappers for file operations that the DataFrame API doesn't provide."""

from collections.abc import Iterator

from pyspark.sql import SparkSession


class Location:
    """A file or folder, given as a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, resolved against the default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def depth(self) -> int:
        """Return the number of components in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._path)

    def children(self, pattern: str) -> Iterator[str]:
        """Return the child names that match a glob, in descending order. Each name is fetched lazily from the JVM."""
        matches = self._system.globStatus(self._path.suffix(f"/{pattern}")) or []
        return (
            matches[index].getPath().getName()
            for index in reversed(range(len(matches)))
        )

    def read_text(self) -> str:
        """Read the entire file as text. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a small text file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(".draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._system.rename(temp_path, self._path):
            raise OSError(f"could not publish {self._path.toString()}")


class TemporaryFolder(Location):
    """A folder that is created on construction and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
