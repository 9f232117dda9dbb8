"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wraps the Hadoop client for the file system of `root`: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether the path is a regular file."""
        return self._system.isFile(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """Return the names of a directory's direct children, or an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        # Fetching all paths as a single string saves two JVM calls per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._statuses(directory)
        )
        paths_str = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return f",{paths_str[1:-1]}".split(f",{self.qualified(directory)}/")[1:]

    def signature(self, path: str) -> list[tuple[str, int, int]]:
        """List the path, size and modification time of a file or each directory entry; empty if the path is missing."""
        statuses = self._statuses(path) if self.exists(path) else []
        return sorted(
            (status.getPath().toString(), status.getLen(), status.getModificationTime())
            for status in statuses
        )

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it already exists."""
        self._system.create(self._path(path), False).close()

    def move(self, path: str, target_dir: str) -> None:
        """Atomically move a file into a directory."""
        self._system.mkdirs(self._path(target_dir))
        if not self._system.rename(
            self._path(path), self._path(f"{target_dir}/{path.rpartition('/')[2]}")
        ):
            raise OSError(f"Could not move {path} to {target_dir}")

    def remove(self, path: str) -> None:
        """Delete a file, or a directory recursively."""
        self._system.delete(self._path(path), True)

    def _statuses(self, path: str):
        return self._system.listStatus(self._path(path))
