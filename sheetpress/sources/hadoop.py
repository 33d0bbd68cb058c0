"""Driver-side file operations on any storage that Spark can access."""

import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator

from pyspark.sql import SparkSession


class HadoopPath:
    """A path resolved with the Spark session's Hadoop file systems and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        children = self._system.listStatus(self._path) if self.exists() else []
        return sorted(child.getPath().getName() for child in children)

    def files(self, recursive: bool = False) -> Iterator[str]:
        """Yield relative file paths from a paginated listing of this folder, or nothing if it does not exist."""
        if self.exists():
            statuses = self._system.listFiles(self._path, recursive)
            prefix = f"{self.uri().rstrip('/')}/"
            while statuses.hasNext():
                yield statuses.next().getPath().toString().removeprefix(prefix)

    def read(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> bool:
        """Write the file atomically unless it already exists, and return whether it was created."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return not self.exists() and self._system.rename(temp_path, self._path)


def find_last_sequence_number(get_path: Callable[[int], HadoopPath]) -> int:
    """Find the last file's number by exponential search, or 0 if none exist. Numbers must run from 1 without gaps."""
    upper_bound = 1
    while get_path(upper_bound).exists():
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound), True, key=lambda number: not get_path(number).exists()
    )
