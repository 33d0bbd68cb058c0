"""Derived tables stored as plain Parquet, with atomic multi-table commits.

Every write goes to a new folder, and a small versioned commit manifest then lists the folders that make up each
table. A job that fails before committing therefore has no visible effect, and a job can read the table it replaces.
This module never deletes files. A store supports one writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from hashlib import sha256
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_replace,
    sha2,
    substring,
    upper,
    xxhash64,
)

from sheetpress.operators.pruning import prefilter_with_pushdown
from sheetpress.sources.hadoop import HadoopPath, find_last_sequence_number
from sheetpress.workspace import new_temp_folder

MAX_UNMERGED_UPSERTS = 16
_DIGEST_DIGITS = 16


class TableStore:
    """The latest committed snapshot of the tables under ``root``, plus this instance's uncommitted writes."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._version = find_last_sequence_number(self._note)
        manifest = json.loads(self._note(self._version).read()) if self._version else {}
        self._tables = manifest.get("tables", {})
        self.last_batch_id = manifest.get("batch_id", -1)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def folders(self, name: str) -> list[str]:
        """Return the table's data folders, relative to the root."""
        return self._tables[name]["folders"] if name in self else []

    def superseded_folders(self) -> list[str]:
        """Return the unreferenced folders left by earlier versions and incomplete writes."""
        referenced = {
            "/".join(folder.split("/")[:2])
            for name in self._tables
            for folder in self.folders(name)
        }
        all_folders = (
            f"{name}/{child}"
            for name in self._tables
            for child in self._path(name).child_names()
        )
        return [folder for folder in all_folders if folder not in referenced]

    def schema(self, name: str) -> str:
        if name not in self:
            raise KeyError(f"{self.root} holds no table named {name}.")
        return self._tables[name]["schema"]

    def read(self, name: str, **partition_filters: Iterable[int | str]) -> DataFrame:
        """Read a table, optionally pruned to the partition values given in ``partition_filters``.

        Strings are partitioned by their uppercase value, so ``read("reports", territory=["NOR"])`` matches ``Nor``.
        """
        folders, partition_columns = self.folders(name), (
            self._tables[name]["subfolders"] if partition_filters else []
        )
        if partition_filters.keys() - set(partition_columns):
            raise ValueError(
                f"The table {name} is foldered by {partition_columns} only."
            )
        for column in partition_columns:
            folders = [
                child
                for folder in folders
                for child in (
                    [folder]
                    if f"/{column}_folder=" in folder
                    else self._subfolders(folder)
                )
            ]
            if column in partition_filters:
                suffixes = tuple(
                    (
                        f"={value}"
                        if isinstance(value, int)
                        else sha256(value.encode()).hexdigest()[:_DIGEST_DIGITS]
                    )
                    for value in partition_filters[column]
                )
                folders = [folder for folder in folders if folder.endswith(suffixes)]
        return self._scan(name, folders)

    def look_up(
        self, name: str, lookup_keys: DataFrame, key: Sequence[str]
    ) -> DataFrame:
        """Return a superset of the rows whose ``key`` occurs in ``lookup_keys``; see ``prefilter_with_pushdown``."""
        return prefilter_with_pushdown(self.read(name), lookup_keys, key)

    def append(
        self, name: str, rows: DataFrame, key: str | None = None, balanced: bool = False
    ) -> DataFrame:
        """Append rows, optionally sorted by the lookup ``key``, and return them as read back from storage."""
        return self.upsert(name, rows, lambda df: df, key, balanced)

    def replace(
        self, name: str, rows: DataFrame, subfolders: Iterable[str] = ()
    ) -> None:
        """Overwrite the table, optionally partitioned by the string columns in ``subfolders``."""
        partition_exprs = {
            column: _partition_label(col(column)) for column in subfolders
        }
        self._assign(
            name, rows, [self._write(name, rows, partition_exprs)], partition_exprs
        )

    def replace_slices(
        self, name: str, rows: DataFrame, column: str, values: Iterable[int] | None
    ) -> None:
        """Overwrite only the partitions for the given values of an integer column, or all partitions if None."""
        retained_folders = []
        if values is not None:
            values = list(values)
            rows = rows.filter(col(column).isin(values))
            suffixes = tuple(f"={value}" for value in values)
            retained_folders = [
                folder for folder in self.folders(name) if not folder.endswith(suffixes)
            ]
        new_folders = self._subfolders(self._write(name, rows, {column: col(column)}))
        self._assign(name, rows, retained_folders + new_folders, [column])

    def upsert(
        self,
        name: str,
        rows: DataFrame,
        merge: Callable[[DataFrame], DataFrame],
        key: str | None = None,
        balanced: bool = False,
    ) -> DataFrame:
        """Upsert into a merge-on-read table and return the new rows as read back from storage.

        Only the changed rows are written, so read the table as ``merge(store.read(name))``. Small writes are compacted
        in levels as they accumulate, so each row is rewritten only a few times. With a ``key``, files are sorted by it
        and have Bloom filters, which lets Parquet skip row groups during lookups. Keyed rows are first rebalanced
        into evenly sized files, unless they are already ``balanced`` by an upstream shuffle.
        """
        new_folder = self._write(
            name, rows.hint("rebalance") if key and not balanced else rows, {}, key=key
        )
        self._assign(name, rows, [*self.folders(name), new_folder], [])
        for level in count():
            level_folders = [
                folder for folder in self.folders(name) if folder.endswith(f"-{level}")
            ]
            if len(level_folders) <= MAX_UNMERGED_UPSERTS:
                return self._scan(name, [new_folder])
            compacted = merge(self._scan(name, level_folders))
            if key:
                # Salt with a row hash so that the rows of one key can span multiple files.
                compacted = compacted.repartitionByRange(
                    key, xxhash64(*compacted.columns)
                )
            retained_folders = [
                folder for folder in self.folders(name) if folder not in level_folders
            ]
            self._assign(
                name,
                rows,
                [*retained_folders, self._write(name, compacted, {}, level + 1, key)],
                [],
            )

    def commit(self, batch_id: int | None = None) -> None:
        """Commit all pending writes atomically. Streaming jobs pass their batch id so replays can be detected."""
        version = self._version + 1
        batch_id = self.last_batch_id if batch_id is None else batch_id
        manifest = {"version": version, "batch_id": batch_id, "tables": self._tables}
        if not self._note(version).create(json.dumps(manifest, indent=1).encode()):
            raise RuntimeError(
                f"Another job has changed {self.root} since this one started."
            )
        self._version, self.last_batch_id = version, batch_id

    def _path(self, relative_path: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.root}/{relative_path}")

    def _note(self, version: int) -> HadoopPath:
        return self._path(f"_commits/{version:012d}.json")

    def _subfolders(self, folder: str) -> list[str]:
        return [
            f"{folder}/{child}"
            for child in self._path(folder).child_names()
            if "=" in child
        ]

    def _write(
        self,
        name: str,
        rows: DataFrame,
        partition_exprs: Mapping[str, Column],
        level: int = 0,
        key: str | None = None,
    ) -> str:
        folder = f"{name}/{self._version + 1:06d}-{uuid.uuid4().hex[:12]}-{level}"
        partition_exprs = {
            f"{column}_folder": expr for column, expr in partition_exprs.items()
        }
        if partition_exprs:
            # Rebalancing writes one file per small partition and splits skewed partitions across tasks.
            rows = rows.withColumns(partition_exprs).hint("rebalance", *partition_exprs)
        options = {
            f"parquet.bloom.filter.enabled#{key}": True,
            "parquet.bloom.filter.adaptive.enabled": True,
        }
        writer = (
            rows.sortWithinPartitions(key).write.options(**options)
            if key
            else rows.write
        )
        writer.partitionBy(*partition_exprs).parquet(f"{self.root}/{folder}")
        return folder

    def _assign(
        self, name: str, rows: DataFrame, folders: list[str], subfolders: Iterable[str]
    ) -> None:
        self._tables[name] = {
            "schema": rows.schema.toDDL(),
            "folders": folders,
            "subfolders": list(subfolders),
        }

    def _scan(self, name: str, folders: list[str]) -> DataFrame:
        return read_folders(
            self.spark,
            self.schema(name),
            [f"{self.root}/{folder}" for folder in folders],
        )


def read_folders(spark: SparkSession, schema: str, folders: list[str]) -> DataFrame:
    """Recursively read all Parquet files under the folders into one DataFrame."""
    return (
        spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*folders)
    )


def open_store(spark: SparkSession, output: str | None) -> TableStore:
    """Open the store at ``output``, or a new one in the shared folder if no path is given."""
    return TableStore(spark, output or new_temp_folder(spark, "tables"))


def save_table(
    rows: DataFrame, output: str | None, name: str, subfolders: Iterable[str] = ()
) -> DataFrame:
    """Overwrite and commit one table, and return it as read back from storage."""
    store = open_store(rows.sparkSession, output)
    store.replace(name, rows, subfolders)
    store.commit()
    return store.read(name)


def _partition_label(value: Column) -> Column:
    """Build a path-safe partition label for a user-entered value: a sanitized, readable prefix followed by a hash."""
    normalized = upper(value)
    prefix = regexp_replace(substring(normalized, 1, 32), "[^A-Z0-9-]", "_")
    return concat(prefix, lit("-"), substring(sha2(normalized, 256), 1, _DIGEST_DIGITS))
