"""Running totals per territory and mode, where a correction retracts the values it supersedes.

Each batch looks up only its own tax ids in the history and applies the deltas. These tables are updated together:

``figures``
    Changelog with a ``sign`` 1 row for each counted respondent, and the same row with -1 once it is superseded.
``sums``, ``latest``
    Per group, the exact sums, and the latest upload time with the number of counted respondents at that time.
``totals``
    Per group with a counted respondent: ``respondents``, ``workers``, ``income`` and ``last_uploaded_at``.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count_if,
    floor,
    greatest,
    inline,
    lit,
    log10,
    struct,
    when,
)

from sheetpress.functions.answers import number
from sheetpress.operators.respondents import (
    ARRIVAL_ORDER,
    get_inbox_respondents,
    filter_valid_respondents,
)
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from sheetpress.streaming.feeds import process_available_batches
from sheetpress.vocabulary import INCOME, WORKERS
from sheetpress.workspace import checkpoint_to_shared_folder, run_concurrently

GROUP_KEY = ["territory", "mode"]
FACT_COLUMNS = (*ARRIVAL_ORDER, *GROUP_KEY, "workers", "income")

# Subtracting doubles leaves rounding errors, and no decimal type covers every double. Amounts are therefore summed as
# decimals, in bands of this many orders of magnitude, so retracting even an extreme outlier restores the sum exactly.
BAND_DIGITS = 12
_LOWEST_BAND = -25
_DECIMAL_TYPE = "decimal(38, 14)"


def update_territory_totals(
    uploads: DataFrame, tables: Tables, output: str
) -> TableStore:
    """Incrementally update the ``totals`` table, using the latest valid respondent per tax id in arrival order."""

    def process_batch(batch: DataFrame, store: TableStore) -> None:
        respondents = filter_valid_respondents(
            get_inbox_respondents(
                tables.replacing(inbox_files=batch), [WORKERS, INCOME], typed=True
            )
        )
        incoming = respondents.withColumns(
            {"workers": number(WORKERS), "income": number(INCOME)}
        ).select("nif", *FACT_COLUMNS)
        deltas = store.upsert(
            "figures", _compute_deltas(incoming, store), _consolidate_deltas, key="nif"
        )
        sums = _update_sums(deltas, store)
        latest = _update_latest_arrivals(deltas, store)
        observation = Observation()
        observed_latest = latest.observe(
            observation, count_if(col("holders") == 0).alias("vacated")
        )
        run_concurrently(
            store.spark,
            lambda: store.replace("sums", sums),
            lambda: store.replace("latest", observed_latest),
            lambda: store.replace("totals", _compute_totals(sums, latest)),
        )
        if observation.get["vacated"]:
            store.replace("latest", _recompute_stale_groups(store))
            store.replace(
                "totals", _compute_totals(store.read("sums"), store.read("latest"))
            )

    return process_available_batches(uploads, output, process_batch)


def _compute_deltas(incoming: DataFrame, store: TableStore) -> DataFrame:
    """Return the signed rows that a batch adds to ``figures``. Respondents older than the current one are ignored."""
    candidates = incoming.withColumn("is_new", lit(True))
    if "figures" in store:
        candidates = checkpoint_to_shared_folder(candidates)
        existing = store.look_up("figures", candidates, ["nif"]).filter(col("sign") > 0)
        candidates = candidates.unionByName(
            existing.drop("sign").withColumn("is_new", lit(False))
        )
    fact = struct(*FACT_COLUMNS)
    new = col("new")
    old = col("old")
    latest = candidates.groupBy("nif").agg(
        F.max(when(col("is_new"), fact)).alias("new"),
        F.max(when(~col("is_new"), fact)).alias("old"),
    )
    deltas = array_compact(
        array(new.withField("sign", lit(1)), old.withField("sign", lit(-1)))
    )
    return latest.filter(old.isNull() | (new > old)).select("nif", inline(deltas))


def _consolidate_deltas(figures: DataFrame) -> DataFrame:
    return (
        figures.groupBy("nif", *FACT_COLUMNS)
        .agg(F.sum("sign").cast("int").alias("sign"))
        .filter(col("sign") != 0)
    )


def _update_sums(deltas: DataFrame, store: TableStore) -> DataFrame:
    value = col("value")
    band = greatest(floor(log10(F.abs(value)) / BAND_DIGITS), lit(_LOWEST_BAND))
    scaled_value = (col("sign") * value / F.pow(10, BAND_DIGITS * band)).cast(
        _DECIMAL_TYPE
    )
    amounts = deltas.unpivot(
        [*GROUP_KEY, "sign"], ["workers", "income"], "measure", "value"
    ).dropna(subset="value")
    sums = amounts.select(
        *GROUP_KEY,
        "measure",
        band.alias("band"),
        col("sign").alias("terms"),
        scaled_value.alias("digits")
    )
    if "sums" in store:
        sums = sums.unionByName(store.read("sums"))
    sums = sums.groupBy(*GROUP_KEY, "measure", "band").agg(
        F.sum("terms").alias("terms"), F.sum("digits").alias("digits")
    )
    return sums.filter(col("terms") > 0)


def _compute_totals(sums: DataFrame, latest: DataFrame) -> DataFrame:
    amount = col("digits").cast("double") * F.pow(10, BAND_DIGITS * col("band"))
    measures = ("workers", "income")
    amounts = sums.groupBy(*GROUP_KEY).agg(
        *(F.sum(when(col("measure") == name, amount)).alias(name) for name in measures)
    )
    totals = latest.join(amounts, GROUP_KEY, "left")
    return totals.select(
        *GROUP_KEY,
        "respondents",
        *measures,
        col("arrived_at").alias("last_uploaded_at")
    )


def _update_latest_arrivals(deltas: DataFrame, store: TableStore) -> DataFrame:
    """Apply the deltas to each group's latest arrival time.

    If all respondents at that time are retracted and none arrived later, the group is left stale, with 0 ``holders``.
    """
    counts = _to_signed_counts(deltas)
    if "latest" in store:
        counts = counts.unionByName(
            store.read("latest").withColumn("was_latest", lit(True))
        )
    return _aggregate_latest_arrivals(counts)


def _recompute_stale_groups(store: TableStore) -> DataFrame:
    """Return the stored ``latest`` table with only its stale groups recomputed from the history."""
    latest = store.read("latest")
    is_stale = col("holders") == 0
    history = store.look_up("figures", latest.filter(is_stale), GROUP_KEY)
    recomputed = _aggregate_latest_arrivals(_to_signed_counts(history)).join(
        latest.filter(is_stale), GROUP_KEY, "left_semi"
    )
    return latest.filter(~is_stale).unionByName(recomputed)


def _to_signed_counts(figures: DataFrame) -> DataFrame:
    signs = (col("sign").alias(name) for name in ("respondents", "holders"))
    return figures.select(
        *GROUP_KEY, "arrived_at", *signs, lit(False).alias("was_latest")
    )


def _aggregate_latest_arrivals(counts: DataFrame) -> DataFrame:
    counts_by_arrival = counts.groupBy(*GROUP_KEY, "arrived_at").agg(
        *(F.sum(name).alias(name) for name in ("respondents", "holders")),
        bool_or("was_latest").alias("was")
    )
    candidate = when((col("holders") > 0) | col("was"), struct("arrived_at", "holders"))
    groups = counts_by_arrival.groupBy(*GROUP_KEY).agg(
        F.sum("respondents").alias("respondents"), F.max(candidate).alias("latest")
    )
    return groups.filter(col("respondents") > 0).select(
        *GROUP_KEY, "respondents", "latest.*"
    )
