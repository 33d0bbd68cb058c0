"""Streaming jobs over archived cells, which may arrive late, duplicated or out of order."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_distinct,
    flatten,
    forall,
    lit,
    rank,
    row_number,
    shiftright,
    size,
    struct,
    when,
)

from sheetpress.functions.answers import is_indicator, is_unparsed, territory_code
from sheetpress.functions.text import null_to_empty, present
from sheetpress.operators.answers import (
    CELL_KEY,
    RESPONDENT_KEY,
    clean_cells,
    with_typed_values,
)
from sheetpress.sources.store import TableStore
from sheetpress.streaming.feeds import process_available_batches
from sheetpress.vocabulary import INCOME, NAME, NIF, REQUIRED_PROPERTIES
from sheetpress.workspace import checkpoint_to_shared_folder, run_concurrently

# Offset of the scheduled run from midnight UTC. Intake metric windows span from one run to the next.
RUN_TIME = "6 hours"

# A block is 64 adjacent cells of a sheet row, so a single bitmask, ``bits``, records which of them are present.
_BLOCK_KEY = ("sheet_id", "row_no", "block")

_RECORD_PROPERTIES = {"nif": NIF, "name": NAME, "income": INCOME}
_FIRST_SEEN_COLUMNS = {f"first_{prop}_at": prop for prop in REQUIRED_PROPERTIES}
_INTAKE_CATEGORIES = ("missing", "reason_codes", "unparsed")


def land_cells(cells: DataFrame, output: str) -> TableStore:
    """Append deduplicated cells to the ``cells`` table and count all deliveries; see ``read_ledger``."""

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        delivery_counts = _sum_deliveries(batch.withColumn("deliveries", lit(1)))
        new_cells = _deduplicate_cells(batch, store)
        run_concurrently(
            store.spark,
            lambda: store.append("cells", new_cells, key="sheet_id", balanced=True),
            lambda: store.upsert("deliveries", delivery_counts, _sum_deliveries),
        )

    return process_available_batches(cells, output, process_batch)


def read_ledger(store: TableStore) -> DataFrame:
    """Return ingestion statistics per sheet, including the number of duplicate deliveries dropped."""
    cells = store.read("cells")
    block_stats = (
        _with_block_index(cells)
        .groupBy("sheet_id", "block")
        .agg(
            F.count("*").alias("cells"),
            F.count(present(col("cell"))).alias("filled_cells"),
            coalesce(bit_count(bit_or(_column_bitmask())), lit(0)).alias("respondents"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    sheet_stats = block_stats.groupBy("sheet_id").agg(
        *(F.sum(name).alias(name) for name in ("cells", "filled_cells", "respondents")),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
    )
    row_counts = cells.groupBy("sheet_id").agg(
        count_distinct("row_no").alias("sheet_rows")
    )
    duplicate_count = (col("deliveries") - col("cells")).alias("repeats")
    return (
        sheet_stats.join(row_counts, "sheet_id")
        .join(_sum_deliveries(store.read("deliveries")), "sheet_id")
        .select(
            "sheet_id",
            "cells",
            "filled_cells",
            "respondents",
            "sheet_rows",
            duplicate_count,
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def assemble_respondents(
    cells: DataFrame, registry: DataFrame, output: str
) -> TableStore:
    """Upsert the partial respondent records from each batch; see ``read_records``.

    Each value is stored with its source row number, so merging partial records is order-independent.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        records = (
            clean_cells(batch)
            .groupBy(*RESPONDENT_KEY)
            .agg(
                F.min(struct("row_no", "heading")).alias("top"),
                *(
                    F.max(_when_property(prop, struct("row_no", "answer"))).alias(name)
                    for name, prop in _RECORD_PROPERTIES.items()
                ),
                *(
                    F.min(_when_property(prop, col("loaded_at"))).alias(name)
                    for name, prop in _FIRST_SEEN_COLUMNS.items()
                ),
                F.max("loaded_at").alias("last_loaded_at"),
                collect_set("property").alias("properties"),
            )
        )
        incomes = records.withColumns(
            {"property": lit(INCOME), "answer": col("income.answer")}
        )
        typed_records = with_typed_values(incomes, registry).withColumn(
            "income", struct("income.row_no", "number")
        )
        store.upsert("records", typed_records.select(*records.columns), _merge_records)

    return process_available_batches(cells, output, process_batch, cache=False)


def read_records(store: TableStore) -> DataFrame:
    """Return each respondent's current record. ``ready_at`` is when it first had all properties a report requires."""
    first_seen = array(*_FIRST_SEEN_COLUMNS)
    return _merge_records(store.read("records")).select(
        *RESPONDENT_KEY,
        territory_code(col("top.heading")).alias("territory"),
        col("nif.answer").alias("nif"),
        col("name.answer").alias("name"),
        col("income.number").alias("income"),
        size("properties").cast("long").alias("properties"),
        when(
            forall(first_seen, lambda ts: ts.isNotNull()), array_max(first_seen)
        ).alias("ready_at"),
        "last_loaded_at",
    )


def update_intake_metrics(
    cells: DataFrame, registry: DataFrame, output: str
) -> TableStore:
    """Count distinct indicator cells by daily window and territory; see ``read_intake_metrics``.

    Counted cells are tracked in bitmasks, so only a few integers per sheet row are shuffled and stored.
    """

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        classified = (
            with_typed_values(clean_cells(batch), registry)
            .filter(is_indicator())
            .select(
                *CELL_KEY,
                F.window("loaded_at", "1 day", startTime=RUN_TIME)["start"].alias(
                    "window_start"
                ),
                null_to_empty(territory_code(col("heading"))).alias("territory"),
                col("answer").isNull().cast("int").alias("missing"),
                col("reason_code").isNotNull().cast("int").alias("reason_codes"),
                is_unparsed().cast("int").alias("unparsed"),
            )
        )
        # A cell with a null column number also has a null block, so its fallback bit cannot collide with another cell.
        bitmask = bit_or(coalesce(_column_bitmask(), lit(1))).alias("bits")
        grouped = _with_block_index(classified).groupBy(
            *_BLOCK_KEY, "window_start", "territory", *_INTAKE_CATEGORIES
        )
        blocks = checkpoint_to_shared_folder(grouped.agg(bitmask))
        new_blocks = store.append(
            "counted_blocks", _exclude_counted_cells(blocks, store), key="sheet_id"
        )
        count = bit_count("bits")
        counts = new_blocks.withColumns(
            {"cells": count, **{name: col(name) * count for name in _INTAKE_CATEGORIES}}
        )
        store.upsert("windows", _sum_windows(counts), _sum_windows)

    return process_available_batches(cells, output, process_batch, cache=False)


def read_intake_metrics(store: TableStore) -> DataFrame:
    """Return the total, missing, reason-coded and unparsed cell counts per window and territory."""
    return _sum_windows(store.read("windows"))


def _with_block_index(cells: DataFrame) -> DataFrame:
    return cells.withColumn("block", shiftright("col_no", 6))


def _column_bitmask() -> Column:
    return call_function("shiftleft", lit(1).cast("long"), col("col_no").bitwiseAND(63))


def _to_bitmasks(cells: DataFrame) -> DataFrame:
    return _with_block_index(cells).select(*_BLOCK_KEY, _column_bitmask().alias("bits"))


def _with_seen_bits(rows: DataFrame, stored_masks: DataFrame) -> DataFrame:
    """Add a ``seen`` column with the bitwise OR of the stored ``bits`` for each row's block."""
    # Force a sort-merge join: keys compress so well that Spark would otherwise broadcast a table that is too large.
    seen_masks = (
        stored_masks.groupBy(*_BLOCK_KEY)
        .agg(bit_or("bits").alias("seen"))
        .hint("merge")
    )
    return rows.join(seen_masks, list(_BLOCK_KEY), "left").fillna({"seen": 0})


def _deduplicate_cells(batch: DataFrame, store: TableStore) -> DataFrame:
    """Drop in-batch duplicates and already stored cells.

    Both steps and the subsequent write share a single shuffle and sort by block.
    """
    window = Window.partitionBy(*_BLOCK_KEY).orderBy(
        *(name for name in batch.columns if name not in _BLOCK_KEY)
    )
    cells = _with_block_index(batch).withColumn(
        "is_first", row_number().over(window) == rank().over(window)
    )
    cells = cells.filter(col("is_first"))
    if "cells" in store:
        cells = _with_seen_bits(
            cells, _to_bitmasks(store.look_up("cells", batch, CELL_KEY))
        )
        cells = cells.filter(
            coalesce(col("seen").bitwiseAND(_column_bitmask()), lit(0)) == 0
        )
    return cells.select(*batch.columns)


def _exclude_counted_cells(blocks: DataFrame, store: TableStore) -> DataFrame:
    """Clear the bits of already counted cells. Legacy stores track these in ``counted_cells``, one row per cell."""
    counted_dfs = (
        [store.look_up("counted_blocks", blocks, _BLOCK_KEY)]
        if "counted_blocks" in store
        else []
    )
    if "counted_cells" in store:
        counted_dfs.append(
            _to_bitmasks(store.look_up("counted_cells", blocks, ["sheet_id", "row_no"]))
        )
    if not counted_dfs:
        return blocks
    stored_masks = reduce(
        DataFrame.union, (rows.select(*_BLOCK_KEY, "bits") for rows in counted_dfs)
    )
    uncounted = _with_seen_bits(blocks, stored_masks).withColumn(
        "bits", col("bits").bitwiseAND(bitwise_not("seen"))
    )
    return uncounted.filter(col("bits") != 0).select(*blocks.columns)


def _sum_deliveries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("sheet_id").agg(F.sum("deliveries").alias("deliveries"))


def _when_property(prop: str, value: Column) -> Column:
    return when(col("property") == prop, value)


def _merge_records(records: DataFrame) -> DataFrame:
    return records.groupBy(*RESPONDENT_KEY).agg(
        *(F.min(name).alias(name) for name in ("top", *_FIRST_SEEN_COLUMNS)),
        *(F.max(name).alias(name) for name in (*_RECORD_PROPERTIES, "last_loaded_at")),
        array_distinct(flatten(collect_list("properties"))).alias("properties"),
    )


def _sum_windows(rows: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("cells", *_INTAKE_CATEGORIES))
    return rows.groupBy("window_start", "territory").agg(*sums)
