"""List, read and write individually named files on executors.

Spark's built-in file sources generate their output file names, and on read they skip empty files and names that
start with ``_`` or ``.``. Sheets and pages have user-supplied names, so this module must support any name.
"""

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import islice
from posixpath import dirname

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, lit, raise_error

from sheetpress.sources.hadoop import HadoopPath
from sheetpress.workspace import new_temp_folder, task_count

PAGE_SIZE = 10_000
_BATCH_BYTES = 16 * 2**20

Batches = Iterable[pa.RecordBatch]
# A file's size and UTC modification time, which together identify a version of the file.
FileFingerprint = tuple[int, datetime]


class Folder:
    """A folder on shared storage that is usable from executors. Paths are relative to it."""

    def __init__(self, spark: SparkSession | None, location: str):
        """Resolve the location through Hadoop so paths without a scheme match Spark's. A full URI needs no session."""
        uri = HadoopPath(spark, location).uri() if spark else location
        if uri.startswith("file:"):
            self.system = fs.LocalFileSystem()
            self.root = uri.removeprefix("file:")
        else:
            self.system, self.root = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))

    def locate(self, path: str) -> str:
        return f"{self.root}/{path}".rstrip("/")

    def scan(self, path: str) -> Iterator[tuple[str, bool]]:
        """Lazily yield ``(path, is_folder)`` for each entry in a folder on a mounted file system."""
        try:
            entries = os.scandir(self.locate(path))
        except (FileNotFoundError, NotADirectoryError):
            return
        with entries:
            for entry in entries:
                yield f"{path}/{entry.name}".lstrip("/"), entry.is_dir()

    def identities(self, paths: list[str]) -> list[FileFingerprint | None]:
        """Return the current fingerprint of each path, or None for paths that are not files."""
        infos = self.system.get_file_info([self.locate(path) for path in paths])
        return [
            (info.size, info.mtime.replace(tzinfo=None)) if info.is_file else None
            for info in infos
        ]

    def make(self, path: str) -> None:
        self.system.create_dir(self.locate(path))

    def read(self, path: str) -> bytes:
        with self.system.open_input_stream(
            self.locate(path), compression=None
        ) as stream:
            return stream.read()

    def read_unchanged(self, path: str, fingerprint: FileFingerprint) -> bytes | None:
        """Return the file's bytes if it matches ``fingerprint`` both before and after the read, otherwise None."""
        if self.identities([path]) != [fingerprint]:
            return None
        try:
            content = self.read(path)
        except OSError:
            # Network file systems raise their own errors when a file is removed while it is open.
            if self.identities([path]) == [fingerprint]:
                raise
            return None
        return content if self.identities([path]) == [fingerprint] else None

    def write(self, path: str, content: bytes, temp_path: str) -> None:
        """Write to ``temp_path`` and then rename, so that ``path`` is never partially written."""
        with self.system.open_output_stream(
            self.locate(temp_path), compression=None
        ) as stream:
            stream.write(content)
        self.system.move(self.locate(temp_path), self.locate(path))


def list_files(
    spark: SparkSession, location: str, under: str = "", depth: int | None = 0
) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``modified_at`` of the files ``depth`` levels below ``under``."""
    return describe_files(list_paths(spark, location, under, depth), location)


def list_paths(
    spark: SparkSession, location: str, under: str = "", depth: int | None = 0
) -> DataFrame:
    """List the ``path`` of each file ``depth`` levels below ``under``, or recursively if ``depth`` is None.

    Paths are paginated by ``PAGE_SIZE``, so no process holds a full folder listing in memory. On a mounted file
    system, the subfolder scans are distributed across tasks.
    """
    folder = Folder(spark, location)
    if not isinstance(folder.system, fs.LocalFileSystem):
        return list_paths_through_hadoop(spark, location, under, depth)

    def iter_paths(
        parent: str, folders: bool = False, recursive: bool = False
    ) -> Iterator[str]:
        for path, is_folder in folder.scan(parent):
            if is_folder == folders:
                yield path
            elif recursive:
                yield from iter_paths(path, recursive=True)

    def list_children(parents: DataFrame, **options: bool) -> DataFrame:
        def list_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            yield from _batch_paths(
                path
                for parent in _iter_column_values(batches, "path")
                for path in iter_paths(parent, **options)
            )

        return parents.mapInArrow(list_partition, "path string")

    parents = spark.range(1, numPartitions=1).select(lit(under).alias("path"))
    if depth is None:
        return list_children(parents).unionByName(
            list_children(_spread(list_children(parents, folders=True)), recursive=True)
        )
    for _ in range(depth):
        parents = _spread(list_children(parents, folders=True))
    return list_children(parents)


def list_paths_through_hadoop(
    spark: SparkSession, location: str, under: str = "", depth: int | None = 0
) -> DataFrame:
    """Implement ``list_paths`` for HDFS and object stores, where PyArrow cannot paginate listings.

    The Hadoop client fetches the listing page by page, and each page is appended directly to a table on shared storage.
    """
    root = HadoopPath(spark, f"{location}/{under}")
    listing_dir = new_temp_folder(spark, "listing")
    matching_paths = (
        path
        for path in root.files(recursive=depth != 0)
        if depth in (None, path.count("/"))
    )
    spark.createDataFrame([], "path string").write.parquet(listing_dir)
    for page in _batch_paths(f"{under}/{path}".lstrip("/") for path in matching_paths):
        spark.createDataFrame(pa.table(page)).coalesce(1).write.mode("append").parquet(
            listing_dir
        )
    return spark.read.parquet(listing_dir)


def describe_files(paths: DataFrame, location: str) -> DataFrame:
    """Return each distinct ``path`` that is still a file, with its ``size_bytes`` and ``modified_at``.

    Fetching metadata is the slow part of a listing, so it is distributed across all tasks, even for a single folder.
    """
    # Deduplicate, as a folder modified during listing may return the same name twice.
    distinct_paths = _spread(paths.select("path")).distinct()
    return (
        with_file_fingerprint(distinct_paths, location, col("path"))
        .dropna(subset="identity")
        .select("path", "identity.*")
    )


def with_file_fingerprint(rows: DataFrame, location: str, path: Column) -> DataFrame:
    """Add an ``identity`` column with each file's size and modification time; null if ``path`` is null or not a file."""
    folder = Folder(rows.sparkSession, location)

    @arrow_udf("struct<size_bytes: bigint, modified_at: timestamp_ntz>")
    def get_fingerprints(paths: pa.Array) -> pa.Array:
        fingerprints = iter(folder.identities(paths.drop_null().to_pylist()))
        struct_type = pa.struct(
            {"size_bytes": pa.int64(), "modified_at": pa.timestamp("us")}
        )
        return pa.array(
            [
                next(fingerprints) if has_path else None
                for has_path in paths.is_valid().to_pylist()
            ],
            struct_type,
        )

    return rows.withColumn("identity", get_fingerprints.asNondeterministic()(path))


def read_files(listing: DataFrame, location: str) -> DataFrame:
    """Add a binary ``content`` column with the exact version of each file that was listed.

    The content is null if the file has been modified, renamed or deleted since the listing, including during the read.
    """
    folder = Folder(listing.sparkSession, location)

    def read_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for files_read, file in enumerate(
                batch.select(["path", "size_bytes", "modified_at"]).to_pylist(), start=1
            ):
                contents.append(
                    folder.read_unchanged(
                        file["path"], (file["size_bytes"], file["modified_at"])
                    )
                )
                buffered_bytes += file["size_bytes"]
                if buffered_bytes >= _BATCH_BYTES or files_read == len(batch):
                    rows = batch.slice(files_read - len(contents), len(contents))
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    return _spread(listing).mapInArrow(
        read_partition, f"{listing.schema.toDDL()}, content binary"
    )


def read_settings(spark: SparkSession, location: str, suffix: str) -> DataFrame:
    """Read the ``path`` and ``content`` of files ending in ``suffix``. The job fails if any changes after being listed."""
    files = read_files(
        list_files(spark, location).filter(col("path").endswith(suffix)), location
    )
    changed_error = raise_error(
        concat(col("path"), lit(f" in {location} was changed while it was being read."))
    )
    return files.select("path", coalesce("content", changed_error).alias("content"))


def exclude_existing_files(rows: DataFrame, location: str, path: Column) -> DataFrame:
    """Keep rows whose ``path`` is null or not a file. Paths are checked individually to avoid listing large folders."""
    if not HadoopPath(rows.sparkSession, location).exists():
        return rows
    return (
        with_file_fingerprint(rows, location, path)
        .filter(col("identity").isNull())
        .drop("identity")
    )


def write_files(files: DataFrame, location: str) -> int:
    """Write each row's ``content`` to its ``path``, which must be unique, and return the number of files written.

    Each file is written atomically, so task retries are safe. Each call has its own staging folder, which
    is deleted at the end along with any temporary files left by failed tasks.
    """
    folder = Folder(files.sparkSession, location)
    staging_dir = f"_drafts-{uuid.uuid4().hex}"

    def write_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        created_dirs = set()
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"].to_pylist()
            ):
                if dirname(path) not in created_dirs:
                    folder.make(dirname(path))
                    created_dirs.add(dirname(path))
                folder.write(path, content, temp_path)
            yield batch.select(["path"])

    folder.make(staging_dir)
    try:
        contents = files.select("path", col("content").cast("binary"))
        return contents.mapInArrow(write_partition, "path string").count()
    finally:
        folder.system.delete_dir(folder.locate(staging_dir))


def _iter_column_values(batches: Batches, column: str) -> Iterator[str]:
    for batch in batches:
        yield from batch[column].to_pylist()


def _batch_paths(paths: Iterator[str]) -> Iterator[pa.RecordBatch]:
    while page := list(islice(paths, PAGE_SIZE)):
        yield pa.record_batch({"path": page})


def _spread(rows: DataFrame) -> DataFrame:
    return rows.repartition(task_count(rows.sparkSession), "path")
