"""Data quality checks for issues that would be visible on report pages."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    least,
    lit,
    row_number,
    size,
    sort_array,
    when,
    xxhash64,
)

from sheetpress.functions.answers import answer, number, property_name
from sheetpress.functions.display import title_key
from sheetpress.functions.paths import mode_from_name
from sheetpress.functions.report_fields import code_notes
from sheetpress.operators.answers import RESPONDENT_KEY
from sheetpress.operators.lookups import unpivot_catalog, shown_properties
from sheetpress.operators.pages import (
    build_page_candidates,
    deduplicate_page_candidates,
)
from sheetpress.operators.respondents import (
    ARRIVAL_ORDER,
    standing_respondents,
    valid_respondents,
)
from sheetpress.sources.tables import Tables
from sheetpress.vocabulary import (
    ASSESSMENT,
    GENDER_SHARES,
    INCOME_SHARES,
    MODES,
    ORGANISATIONS,
    REQUIRED_PROPERTIES,
    SELF_EMPLOYED,
)
from sheetpress.workspace import broadcast_if_small, checkpoint_to_shared_folder


def sheet_layout_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property rows that are missing from each archived sheet but needed by its report."""
    tables = Tables(spark, data_dir)
    cells = tables["sheet_cells"]
    sheets = tables["landed_sheets"].select(
        "sheet_id", mode_from_name(col("file_name")).alias("mode")
    )
    respondent_counts = cells.groupBy("sheet_id").agg(
        count_distinct("col_no").alias("respondents")
    )
    shown_by_mode = (
        shown_properties(tables["property_registry"])
        .groupBy("mode")
        .agg(collect_set("property").alias("shown"))
    )
    properties = array_union(lit(list(REQUIRED_PROPERTIES)), coalesce("shown", array()))
    expected = sheets.filter(col("mode").isin(*MODES)).join(
        respondent_counts, "sheet_id"
    )
    expected = expected.join(
        broadcast_if_small(shown_by_mode), "mode", "left"
    ).withColumn("property", explode(properties))
    actual = (
        cells.select("sheet_id", "property")
        .distinct()
        .withColumn("property", property_name(col("property")))
    )
    return expected.join(actual, ["sheet_id", "property"], "left_anti").select(
        "sheet_id",
        "property",
        col("property").isin(*REQUIRED_PROPERTIES).alias("required"),
        "respondents",
    )


def share_sum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gender or income shares that are out of range or do not sum to 100 (+/- 1). Pages show them unscaled."""
    groups = (INCOME_SHARES, GENDER_SHARES[ORGANISATIONS], GENDER_SHARES[SELF_EMPLOYED])
    income, organisation_gender, self_employed_gender = (
        array_compact(array(*map(number, group))) for group in groups
    )
    gender = when(col("mode") == ORGANISATIONS, organisation_gender).otherwise(
        self_employed_gender
    )
    properties = [prop for group in groups for prop in group]
    respondents = standing_respondents(
        Tables(spark, data_dir), properties, typed=True, income=income, gender=gender
    )
    unpivoted = respondents.unpivot(
        list(RESPONDENT_KEY), ["income", "gender"], "share_group", "shares"
    )
    total = aggregate("shares", lit(0.0), lambda acc, share: acc + share)
    is_out_of_range = (array_min("shares") < 0) | (array_max("shares") > 100)
    issue = when(is_out_of_range, "out_of_range").when(
        ~total.between(99, 101), "bad_total"
    )
    return (
        unpivoted.filter(size("shares") > 0)
        .select(
            *RESPONDENT_KEY,
            "share_group",
            size("shares").alias("numbers"),
            total.alias("total"),
            issue.alias("issue")
        )
        .dropna(subset="issue")
    )


def translation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing translations that leave blanks in reports, with counts of affected pages and territories."""
    tables = Tables(spark, data_dir)
    property_filter = col("takes_notes") | (col("property") == ASSESSMENT)
    note_keys = when(col("mode") == ORGANISATIONS, code_notes()["note_key"]).otherwise(
        array()
    )
    respondent_msg_keys = sort_array(
        array_union(array(title_key(answer(ASSESSMENT))), note_keys)
    )
    respondents = standing_respondents(
        tables,
        property_filter,
        typed=True,
        own_keys=respondent_msg_keys,
        languages=col("languages"),
    )
    # Pre-aggregate pages with the same message keys before exploding their many shared labels.
    page_counts = (
        respondents.withColumn("lang", explode("languages"))
        .groupBy("territory", "mode", "lang", "own_keys")
        .count()
    )

    properties = shown_properties(tables["property_registry"])
    labels = properties.groupBy("mode").agg(collect_set("label_key").alias("labels"))
    msg_keys = array_union("own_keys", coalesce("labels", array()))
    required = page_counts.join(labels, "mode", "left").withColumn(
        "msg_key", explode(msg_keys)
    )
    translated = unpivot_catalog(tables["message_catalog"]).filter(col("message") != "")
    return (
        required.join(translated, ["lang", "msg_key"], "left_anti")
        .groupBy("lang", "msg_key")
        .agg(
            F.sum("count").alias("pages"),
            count_distinct("territory").alias("territories"),
        )
    )


def proofreading_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 5, seed: int = 42
) -> DataFrame:
    """Return a reproducible sample of pages stratified by territory, language and mode, with sampling weights.

    The pages with the lowest seeded hash are selected. Spark applies that limit in every task before the shuffle,
    so a large stratum is never shuffled in full to a single partition.
    """
    stratum_key = ["territory", "lang", "mode"]
    candidates = build_page_candidates(
        valid_respondents(Tables(spark, data_dir))
    ).select("page_path", *stratum_key, *ARRIVAL_ORDER)
    pages = checkpoint_to_shared_folder(
        deduplicate_page_candidates(candidates, regenerate=True)
    )
    stratum_sizes = pages.groupBy(*stratum_key).agg(count("*").alias("stratum_pages"))
    sample_window = Window.partitionBy(*stratum_key).orderBy(
        xxhash64(lit(seed), "page_path"), "page_path"
    )
    sampled = pages.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= per_stratum
    )
    weight = (col("stratum_pages") / least("stratum_pages", lit(per_stratum))).alias(
        "weight"
    )
    return sampled.join(stratum_sizes, stratum_key).select(
        "page_path", *stratum_key, *RESPONDENT_KEY, "stratum_pages", weight
    )
