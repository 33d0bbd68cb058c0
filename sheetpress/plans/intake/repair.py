"""Repair misspelled territories and property names that a run would otherwise reject or ignore."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from sheetpress.functions.answers import territory_code
from sheetpress.functions.csv_text import to_csv_field, to_csv_text, split_raw_fields
from sheetpress.functions.names import CONFIDENT_MATCH_SCORE
from sheetpress.functions.text import present
from sheetpress.operators.matching import find_best_matches
from sheetpress.operators.respondents import (
    get_inbox_respondents,
    filter_valid_respondents,
)
from sheetpress.operators.sheets import (
    FIRST_RESPONDENT_FIELD,
    PROPERTY_FIELD,
    explode_sheet_records,
    parse_sheets,
)
from sheetpress.operators.skew import broadcast_or_salted_join
from sheetpress.sources.inbox import write_inbox
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.workspace import (
    broadcast_if_small,
    checkpoint_to_shared_folder,
    new_temp_folder,
    run_concurrently,
)

REPAIRED_FOLDER = "repaired"
FIELD_KEY = ("file_id", "row_no", "col_no")


def sheet_repair_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``repair_sheets`` on the tables in ``data_dir`` and return the outcome for each unrecognised field."""
    fields = repair_sheets(
        Tables(spark, data_dir), output or new_temp_folder(spark, "repairs")
    ).read("doubtful_fields")
    return fields.select(
        *FIELD_KEY, "typed", "suggestion", "score", "status", "rescued"
    )


def repair_sheets(tables: Tables, output: str) -> TableStore:
    """Write a corrected copy of each ``inbox_files`` sheet that has a confident correction; see ``doubtful_fields``.

    Copies are written to ``output/repaired``, which any run can use as its inbox. Each keeps the id, time and name of
    its upload, and therefore its mode. Each copy is written atomically and differs only in the repaired fields.

    In the ``doubtful_fields`` table, ``rescued`` counts the respondents of a sheet that are valid only after repair.
    The ``review`` table lists the unrepaired fields with their top three candidates. ``tables`` must also provide
    ``territories`` and ``property_registry``.
    """
    spark = tables.spark
    store = TableStore(tables.spark, output)
    sheets = checkpoint_to_shared_folder(
        parse_sheets(tables["inbox_files"]).drop("file_text")
    )
    fields = checkpoint_to_shared_folder(
        doubtful_fields(tables.replacing(inbox_files=sheets))
    )
    is_repaired = col("status") == "repaired"
    repairs = (
        fields.filter(is_repaired)
        .groupBy("file_id")
        .agg(collect_set(struct("row_no", "typed", "suggestion")).alias("repairs"))
    )
    affected = checkpoint_to_shared_folder(
        sheets.join(repairs, "file_id").withColumn("file_text", _apply_repairs())
    )
    corrected = affected.select("file_id", "file_name", "uploaded_at", "file_text")

    valid_before, valid_after = (
        filter_valid_respondents(
            get_inbox_respondents(tables.replacing(inbox_files=uploads))
        )
        for uploads in (affected, corrected)
    )
    newly_valid = valid_after.join(
        valid_before, ["sheet_id", "col_no"], "left_anti"
    ).groupBy(col("sheet_id").alias("file_id"))
    fields_with_counts = fields.join(
        newly_valid.agg(count("*").alias("rescued")), "file_id", "left"
    ).fillna({"rescued": 0})
    run_concurrently(
        spark,
        lambda: write_inbox(corrected, f"{output}/{REPAIRED_FOLDER}"),
        lambda: store.replace("doubtful_fields", fields_with_counts.drop("offers")),
        lambda: store.replace(
            "review", fields.filter(~is_repaired).drop("suggestion", "score")
        ),
    )
    store.commit()
    return store


def doubtful_fields(tables: Tables) -> DataFrame:
    """Find unknown territories and unregistered property names in readable sheets, each with a ``suggestion``.

    Each distinct ``typed`` value is fuzzy-matched once against all known values of its field type (``sort``), using
    the same scoring as name requests. Ties are broken by name. The ``status`` is ``review`` unless there is a unique,
    confident best match, ``clash`` if the sheet already has a row with the suggested name, and otherwise ``repaired``.
    """
    records = explode_sheet_records(tables["inbox_files"])
    headings = records.filter(col("row_no") == 0).select(
        "file_id", "row_no", posexplode("headings")
    )
    territories = headings.withColumns(
        {
            "col_no": col("pos") + FIRST_RESPONDENT_FIELD,
            "sort": lit("territory"),
            "typed": territory_code(col("col")),
        }
    )
    properties = records.withColumns(
        {
            "col_no": lit(PROPERTY_FIELD),
            "sort": lit("property"),
            "typed": present(col("property")),
        }
    )
    territories, properties = (
        df.select(*FIELD_KEY, "sort", "typed") for df in (territories, properties)
    )

    codes = tables["territories"].select(
        lit("territory").alias("sort"), present(col("code")).alias("typed")
    )
    known_values = codes.union(
        tables["property_registry"].select(lit("property"), present(col("property")))
    ).dropna()
    input_values = territories.unionByName(properties.filter(col("row_no") > 0)).dropna(
        subset="typed"
    )
    unmatched = checkpoint_to_shared_folder(
        input_values.join(
            broadcast_if_small(known_values), ["sort", "typed"], "left_anti"
        )
    )

    best = get("offers", 0)
    runner_up = get("offers", 1)
    suggestions = broadcast_or_salted_join(
        unmatched,
        _suggest_corrections(unmatched, known_values),
        ["sort", "typed"],
        spread_by="file_id",
    ).withColumns({"suggestion": best["name"], "score": best["score"]})
    existing_properties = properties.select(
        "file_id",
        "sort",
        col("typed").alias("suggestion"),
        lit(True).alias("is_in_use"),
    )
    is_confident = (best["score"] >= CONFIDENT_MATCH_SCORE) & ~best["score"].eqNullSafe(
        runner_up["score"]
    )
    status = (
        when(is_confident & col("is_in_use"), "clash")
        .when(is_confident, "repaired")
        .otherwise("review")
    )
    flagged = suggestions.join(
        existing_properties.distinct(), ["file_id", "sort", "suggestion"], "left"
    )
    return flagged.select(
        *FIELD_KEY,
        "sort",
        "typed",
        "suggestion",
        "score",
        status.alias("status"),
        "offers",
    )


def _suggest_corrections(unmatched: DataFrame, known_values: DataFrame) -> DataFrame:
    """Return the top three known values for each distinct unmatched value.

    The field type (``sort``) is passed to the name search as ``sheet_id``, so only values of the same type match.
    """
    distinct_values = unmatched.select("sort", "typed").distinct()
    requests = distinct_values.select(struct("sort", "typed"), "sort", "typed").toDF(
        "request_id", "sheet_id", "typed_name"
    )
    position = row_number().over(Window.partitionBy("sheet_id").orderBy("name"))
    candidates = (
        known_values.distinct()
        .toDF("sheet_id", "name")
        .withColumns({"col_no": position, "nif": lit("")})
    )
    ranked_matches = sort_array(
        collect_list(struct("match_rank", "name", "score"))
    ).alias("offers")
    return checkpoint_to_shared_folder(
        find_best_matches(requests, candidates)
        .groupBy("request_id.sort", "request_id.typed")
        .agg(ranked_matches)
    )


def _apply_repairs() -> Column:
    """Rebuild a parsed sheet's CSV text with ``repairs`` applied. Other fields are unchanged, including quoting."""

    def repair_record(record: Column, row_no: Column) -> Column:
        def repair_field(raw: Column, col_no: Column) -> Column:
            territory = territory_code(get("headings", col_no - FIRST_RESPONDENT_FIELD))

            def is_applicable(repair: Column) -> Column:
                return (repair["row_no"] == row_no) & (
                    (row_no > 0) | (repair["typed"] == territory)
                )

            suggestion = get(F.filter("repairs", is_applicable), 0)["suggestion"]
            return coalesce(
                when(
                    (row_no == 0) | (col_no == PROPERTY_FIELD), to_csv_field(suggestion)
                ),
                raw,
            )

        rewritten = array_join(transform(split_raw_fields(record), repair_field), ",")
        return when(array_contains("repairs.row_no", row_no), rewritten).otherwise(
            record
        )

    return to_csv_text(transform("records", repair_record))
