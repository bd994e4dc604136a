"""Directory operations for any Hadoop-compatible file system."""

from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def create(self) -> None:
        if not self._files.mkdirs(self._path):
            raise OSError(f"Cannot create {self.uri()}")

    def create_temporary(self, prefix: str) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = Folder(self._spark, f"{self.uri()}/{prefix}-{uuid4().hex}")
        temp_dir.create()
        temp_dir._files.deleteOnExit(temp_dir._path)
        return temp_dir.uri()

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def counted(self) -> int:
        """Return the number of times `count_up` has been called on this directory."""
        return max(map(int, self.names()), default=-1) + 1

    def count_up(self) -> None:
        """Increment the counter, stored as the name of an empty marker directory, with a single create or rename."""
        count = self.counted()
        old_marker, new_marker = (
            Folder(self._spark, f"{self.uri()}/{number}")
            for number in (count - 1, count)
        )
        if not count:
            new_marker.create()
        elif not self._files.rename(old_marker._path, new_marker._path):
            raise OSError(f"Cannot rename {old_marker.uri()}")

    def uri(self) -> str:
        """Return the fully qualified URI, so that equivalent paths compare equal."""
        return self._files.makeQualified(self._path).toString()

    def total_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            entry.getPath().toString()
            for entry in self._files.globStatus(self._path) or []
        ]

    def partitions(self, column: str) -> dict[str, str]:
        """Map partition values to paths for the immediate `column=value` subdirectories."""
        prefix, uri = f"{column}=", self.uri()
        return {
            unquote(name.removeprefix(prefix)): f"{uri}/{name}"
            for name in self.names()
            if name.startswith(prefix)
        }
