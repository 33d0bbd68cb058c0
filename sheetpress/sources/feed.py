"""A commit log of the files delivered for an input table, and a streaming source that reads it.

Spark's file source lists its whole folder for every micro-batch, and keeps every path it has seen in memory. It can
only evict entries by age, and then misses late-arriving files with old modification times. A feed instead records
each file in a numbered commit when it arrives. A stream's offset is then just a commit number and a position within
that commit, and each micro-batch reads only its own commit files, however long the log grows.
"""

import json
import math
import uuid
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sheetpress.sources.files import Batches, Folder, describe_files, list_paths
from sheetpress.sources.hadoop import HadoopPath, find_last_sequence_number
from sheetpress.sources.tables import SCHEMAS
from sheetpress.workspace import checkpoint_to_shared_folder, task_count

FILES_PER_COMMIT = 10_000
FILES_PER_BATCH = 10_000
BYTES_PER_TASK = 128 * 2**20
_BATCH_BYTES = 16 * 2**20

# (commit number, number of files in that commit before this offset)
FeedOffset = tuple[int, int]
_INITIAL_OFFSET = (1, 0)


class Feed:
    """A snapshot of the committed Parquet files under ``folder``, as of this object's creation or last commit.

    Commit files are stored in ``log``, by default ``<folder>/_log``. A feed supports any number of streaming readers
    but only one writer at a time, and committed files must not be modified.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: str, log: str | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._schema = SCHEMAS[table]
        self._log = log or f"{folder}/_log"
        self.commits = find_last_sequence_number(self._note)

    def publish(self, rows: DataFrame, rows_per_file: int = 0) -> None:
        """Append rows to the feed. None are visible to streams until all have been written."""
        delivery_dir = f"_published/{uuid.uuid4().hex}"
        rows.write.option("maxRecordsPerFile", rows_per_file).parquet(
            f"{self._folder}/{delivery_dir}"
        )
        output_path = HadoopPath(self._spark, f"{self._folder}/{delivery_dir}")
        folder = Folder(self._spark, self._folder)
        paths = (
            f"{delivery_dir}/{name}"
            for name in output_path.files()
            if name.endswith(".parquet")
        )
        self._commit((path, folder.identities([path])[0][0]) for path in paths)

    def admit(self) -> None:
        """Discover and commit new files added anywhere under the folder by external writers, oldest first.

        As in Spark's own sources, names that start with ``_`` or ``.`` are hidden, so a writer can rename a file into
        place. Executors anti-join the listing with the committed paths, so only new files reach the driver, in pages.
        """
        candidates = list_paths(self._spark, self._folder, depth=None).where(
            ~col("path").rlike(r"(\A|/)[_.]")
        )
        if self.commits:
            # Force a sort-merge join: Spark would underestimate the file list's size from its small range of commit ids.
            candidates = candidates.join(
                self._files().hint("merge"), "path", "left_anti"
            )
        new_files = checkpoint_to_shared_folder(
            describe_files(candidates, self._folder).where(col("size_bytes") > 0)
        )
        self._commit(
            (file.path, file.size_bytes)
            for file in new_files.orderBy("modified_at", "path").toLocalIterator()
        )

    def stream(self, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
        """Stream the rows of the current commits. Later commits are read by the next run from the same checkpoint."""
        self._spark.dataSource.register(FeedSource)
        folder, log = (
            HadoopPath(self._spark, location).uri()
            for location in (self._folder, self._log)
        )
        reader = self._spark.readStream.format(FeedSource.name()).schema(self._schema)
        return reader.load(
            folder=folder,
            log=log,
            commits=self.commits,
            files_per_batch=files_per_batch,
        )

    def read(self, *columns: str) -> DataFrame:
        """Read the given columns of all committed rows. Unlike a Parquet scan, this lists no files on the driver."""
        folder = Folder(self._spark, self._folder)
        table_schema = StructType.fromDDL(self._schema)
        schema = StructType([table_schema[column] for column in columns])

        def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            for path in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                yield from _read_file_split(folder, path, 0, 1, to_arrow_schema(schema))

        return (
            self._files()
            .repartition(task_count(self._spark), "path")
            .mapInArrow(read_partition, schema)
        )

    def _files(self) -> DataFrame:
        log = Folder(self._spark, self._log)

        def read_committed_paths(batches: Batches) -> Iterator[pa.RecordBatch]:
            for commit in (
                commit for batch in batches for commit in batch["id"].to_pylist()
            ):
                yield pa.record_batch(
                    {"path": [path for path, _ in _read_commit_file(log, commit)]}
                )

        return self._spark.range(1, self.commits + 1).mapInArrow(
            read_committed_paths, "path string"
        )

    def _commit(self, files: Iterator[tuple[str, int]]) -> None:
        while entries := list(islice(files, FILES_PER_COMMIT)):
            if not self._note(self.commits + 1).create(json.dumps(entries).encode()):
                raise RuntimeError(
                    f"Another job has written to the feed {self._folder} since this one started."
                )
            self.commits += 1

    def _note(self, commit: int) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._log}/{_commit_file_name(commit)}")


class FeedSource(DataSource):
    """The data source used by ``Feed.stream``."""

    @classmethod
    def name(cls) -> str:
        return "sheetpress_feed"

    def streamReader(self, schema: StructType) -> "FeedReader":
        folder, log = (Folder(None, self.options[name]) for name in ("folder", "log"))
        commits, files_per_batch = (
            int(self.options[name]) for name in ("commits", "files_per_batch")
        )
        return FeedReader(
            folder, log, commits, files_per_batch, to_arrow_schema(schema)
        )


class FeedReader(DataSourceStreamReader):
    """Reads the files of the first ``commits`` commits in order, up to ``files_per_batch`` per micro-batch."""

    def __init__(
        self,
        folder: Folder,
        log: Folder,
        commits: int,
        files_per_batch: int,
        schema: pa.Schema,
    ):
        self._folder = folder
        self._log = log
        self._schema = schema
        self._commits = commits
        self._files_per_batch = files_per_batch
        self._offered = _INITIAL_OFFSET

    def initialOffset(self) -> dict:
        return {"place": _INITIAL_OFFSET}

    def latestOffset(self) -> dict:
        for offset, _, _ in islice(
            self._files_after(self._offered, self._commits), self._files_per_batch
        ):
            self._offered = offset
        return {"place": self._offered}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        start, end = tuple(start["place"]), tuple(end["place"])
        if end < start or (end != _INITIAL_OFFSET and end[0] > self._commits):
            raise RuntimeError(
                "The stream's saved progress lies beyond the end of its feed."
            )
        # On restart, Spark replans the last batch before requesting a new offset, which restores the reader's position.
        self._offered = max(self._offered, end)
        return [
            InputPartition((path, split_index, math.ceil(size / BYTES_PER_TASK)))
            for offset, path, size in self._files_after(
                start, min(end[0], self._commits)
            )
            if offset <= end
            for split_index in range(math.ceil(size / BYTES_PER_TASK))
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            yield from _read_file_split(self._folder, *partition.value, self._schema)

    def _files_after(
        self, place: FeedOffset, last_commit: int
    ) -> Iterator[tuple[FeedOffset, str, int]]:
        for commit in range(place[0], last_commit + 1):
            for position, (path, size) in enumerate(
                _read_commit_file(self._log, commit), start=1
            ):
                if (commit, position) > place:
                    yield (commit, position), path, size


def _commit_file_name(commit: int) -> str:
    return f"{commit:012d}.json"


def _read_commit_file(log: Folder, commit: int) -> list[tuple[str, int]]:
    return json.loads(log.read(_commit_file_name(commit)))


def _read_file_split(
    folder: Folder, path: str, share: int, num_splits: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Read the row groups of the split at index ``share``, cast to ``schema``. Missing columns are filled with nulls."""
    with folder.system.open_input_file(folder.locate(path)) as source:
        file = pq.ParquetFile(source, coerce_int96_timestamp_unit="us")
        available_columns = [
            name for name in schema.names if name in file.schema_arrow.names
        ]
        for group_index in range(share, file.num_row_groups, num_splits):
            row_group = file.metadata.row_group(group_index)
            batch_size = min(
                max(
                    row_group.num_rows
                    * _BATCH_BYTES
                    // max(row_group.total_byte_size, 1),
                    1,
                ),
                10_000,
            )
            for batch in file.iter_batches(
                batch_size, [group_index], available_columns, use_threads=False
            ):
                columns = [
                    batch[name] if name in available_columns else pa.nulls(len(batch))
                    for name in schema.names
                ]
                yield pa.record_batch(columns, schema.names).cast(schema)
