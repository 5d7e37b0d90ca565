"""File and directory operations that Spark's reader and writer lack, for any file system Spark supports."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for a location, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, directory: str) -> Iterator[str]:
        """Yield the entry names in a directory, or nothing if it does not exist."""
        if self.exists(directory):
            yield from (
                status.getPath().getName()
                for status in self._system.listStatus(self._path(directory))
            )

    def holds_data(self, directory: str) -> bool:
        """Return whether a directory has an entry that Spark does not treat as hidden."""
        return any(not name.startswith(("_", ".")) for name in self.names(directory))

    def size(self, directory: str) -> int:
        """Return the total size in bytes of all files under a directory."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_mounted(self) -> bool:
        """Return whether this is a local or mounted file system, accessible without Hadoop."""
        return self._system.getUri().getScheme() == "file"

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty marker file."""
        self._system.create(self._path(path)).close()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file."""
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def rename(self, source: str, target: str) -> None:
        """Move a file or directory to a path that does not exist yet."""
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a file or directory. Intended only for paths the caller has just created."""
        self._system.delete(self._path(path), True)
