"""File system operations missing from the DataFrame API, for any Hadoop-compatible store."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system, resolved from the path's URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._as_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List entry names non-recursively, or return an empty list if the directory doesn't exist."""
        if not self._files.exists(self._path):
            return []
        entries = self._files.listStatus(self._path)
        return [entries[index].getPath().getName() for index in range(len(entries))]

    def holds(self, name: str) -> bool:
        return self._files.exists(self._as_path(self._path, name))

    def is_local(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def mark(self, name: str) -> None:
        """Create an empty marker file, creating the directory if needed."""
        self._files.createNewFile(self._as_path(self._path, name))

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry in this directory."""
        if not self._files.rename(
            self._as_path(self._path, name), self._as_path(self._path, new_name)
        ):
            raise OSError(f"Could not rename {name} to {new_name} in {self._path}")

    def move_into(self, parent_dir: str) -> None:
        """Move this directory, if it exists, into ``parent_dir``, which is created if needed."""
        parent_path = self._as_path(parent_dir)
        self._files.mkdirs(parent_path)
        target_path = self._as_path(parent_path, self._path.getName())
        if self._files.exists(self._path) and not self._files.rename(
            self._path, target_path
        ):
            raise OSError(f"Could not move {self._path} into {parent_dir}")
