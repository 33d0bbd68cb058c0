"""Prefilters that drop unneeded rows before a shuffle.

These filters are performance optimizations only. Those that rely on a broadcast check its size first and keep
every row if it would be too large.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, octet_length, when, xxhash64

from sheetpress.functions.answers import property_name
from sheetpress.functions.expressions import built_once
from sheetpress.workspace import checkpoint_to_shared_folder

# Keys are broadcast as 8-byte hashes, so this caps the broadcast table at tens of megabytes.
MAX_BROADCAST_KEYS = 2_000_000
# Limits on the number of values in a pushed-down predicate and on the size of each value.
MAX_PUSHDOWN_VALUES = 1000
MAX_PUSHDOWN_BYTES = 256


@built_once
def names_one_of(*properties: str) -> Column:
    """Build a predicate matching raw cells for any of ``properties``. Compares the raw name to allow pushdown."""
    # Each underscore doubles the number of spellings, so names with many are compared after cleaning instead.
    ambiguous = [prop for prop in properties if prop.count("_") > 4]
    spellings = {
        "".join(chars)
        for prop in properties
        if prop not in ambiguous
        for chars in product(*("_/" if char == "_" else char for char in prop))
    }
    matches_raw_name = col("property").isin(*sorted(spellings))
    return (
        matches_raw_name | property_name(col("property")).isin(ambiguous)
        if ambiguous
        else matches_raw_name
    )


def prefilter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    key_columns: Sequence[str],
    limit: int = MAX_BROADCAST_KEYS,
) -> DataFrame:
    """Return a superset of the rows whose key occurs in ``keys_df``. Key column types must match on both sides."""
    if keys_df.count() > limit:
        return df
    hashes = keys_df.select(xxhash64(*key_columns).alias("wanted_hash"))
    return df.join(
        broadcast(hashes), xxhash64(*key_columns) == col("wanted_hash"), "left_semi"
    )


def prefilter_with_pushdown(
    df: DataFrame, keys_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Like ``prefilter_by_keys``, but for Parquet files sorted by the first key column.

    That column must not be null in ``keys_df``. If it has few distinct values, they are pushed down to the scan,
    so a small batch avoids reading the full history.
    """
    leading_key = col(key_columns[0])
    pushable_key = when(
        octet_length(leading_key.cast("string")) <= MAX_PUSHDOWN_BYTES, leading_key
    )
    values = [
        row[0]
        for row in keys_df.select(pushable_key)
        .distinct()
        .limit(MAX_PUSHDOWN_VALUES + 1)
        .collect()
    ]
    if len(values) > MAX_PUSHDOWN_VALUES or None in values:
        return prefilter_by_keys(df, keys_df, key_columns)
    filtered = df.filter(leading_key.isin(values))
    return (
        prefilter_by_keys(filtered, keys_df, key_columns)
        if values and len(key_columns) > 1
        else filtered
    )


def flag_possible_duplicates(
    cells: DataFrame, limit: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Add ``maybe_repeated`` to raw cells; where it is false, no other row can supersede the cell.

    Few sheets contain duplicate properties, so a search for rare answers can use this flag to drop most cells early.
    """
    keyed = cells.withColumn(
        "sheet_property", xxhash64("sheet_id", property_name(col("property")))
    )
    duplicate_flags = keyed.groupBy("sheet_property").agg(
        (F.min("row_no") < F.max("row_no")).alias("maybe_repeated")
    )
    duplicate_keys = checkpoint_to_shared_folder(
        duplicate_flags.filter(col("maybe_repeated"))
    )
    if duplicate_keys.count() > limit:
        return cells.withColumn("maybe_repeated", lit(True))
    flagged = keyed.join(broadcast(duplicate_keys), "sheet_property", "left")
    return flagged.fillna({"maybe_repeated": False}).drop("sheet_property")
