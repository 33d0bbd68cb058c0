"""Mix the sources of a corpus to target weights, in blocks of a fixed number of words.

The documents of each source are concatenated in pseudorandom order and split into blocks. Each output shard samples
how many of its slots each source fills. A source's draws are numbered across all shards, and a keyed permutation maps
each draw number to a block index, so a pass over a source samples blocks without replacement. Slots are then joined
to blocks on that index.

Planning shuffles only ids and offsets; text is shuffled only in ``build_mixed_blocks`` or ``build_mixed_documents``.
Sources stay in a distributed table, so they may be of any size and cardinality, such as the hosts of a crawl. Shards
sample from at most ``NUM_STRATA`` strata, and only the per-stratum totals are collected to the driver. A stratum's
draws are assigned pseudorandomly to its sources.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    rint,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType

from sheetpress.functions.expressions import let
from sheetpress.llm import text_arrays as arrays
from sheetpress.operators.skew import with_running_totals, broadcast_or_salted_join
from sheetpress.workspace import checkpoint_to_shared_folder, task_count

WORD = r"[^\x20\x09-\x0D]+"
WORD_AND_SPACE = WORD + r"[\x20\x09-\x0D]*"
SHUFFLE_ROUNDS = 48
NUM_STRATA = 1024
SHARE_PER_DRAW = 1 / 32
LOTS_PER_ROW = 2**14
POSITION_COLUMNS = ("shard", "slot", "offset")


@dataclass(frozen=True)
class MixConfig:
    """Source weights, size and output layout of a mix.

    ``weights`` is either a mapping from source to weight, where missing sources default to 0, or a sequence that is
    cycled over the sources in code point order, nulls last. The mix has ``volume`` times the word count of the corpus,
    but reads no source more than ``max_passes`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_passes: int = 1
    block_words: int = 1024
    blocks_per_shard: int = 8192
    seed: int = 0


DEFAULT_MIX_CONFIG = MixConfig(weights=(3, 1, 2), volume=1.5, max_passes=2)


@dataclass(frozen=True)
class Mixture:
    """A mix plan, stored as two DataFrames that join on ``row_no``.

    ``documents`` has one row per input row, with its ``size`` in words and its source's ``source_size`` and ``target``.
    ``spans`` maps ``n_words`` words of a document, starting at ``first_word``, to an ``offset`` in the block at
    ``shard`` and ``slot``. ``pass_no`` is the pass over the source in which they were sampled.
    """

    documents: DataFrame
    spans: DataFrame


@arrow_udf(LongType())
def word_count(texts: pa.Array) -> pa.Array:
    """Count the words in each text, splitting on ASCII whitespace. Null counts as 0."""
    counts = [np.empty(0, np.int64)]
    for batch in arrays.slice_batches_by_bytes(
        [pa.record_batch({"text": texts})], "text"
    ):
        data, offsets = arrays.flatten_with_newlines(batch["text"])
        counts.append(np.diff(np.searchsorted(arrays.word_spans(data)[0], offsets)))
    return pa.array(np.concatenate(counts))


def allocate_capped_targets(sources: DataFrame, total: float) -> DataFrame:
    """Add a ``target`` column that splits ``total`` by ``weight``, iteratively redistributing any excess over ``cap``."""
    weight, cap = col("weight"), col("cap")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > cap
        # Decimal sums are order-independent, so reruns give bit-identical results.
        uncapped_weight_sum = F.sum(
            when(~is_capped, weight.cast("decimal(38, 20)"))
        ).cast("double")
        n_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped), F.sum(when(is_capped, cap)), uncapped_weight_sum
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", least(allocation, cap.cast("double")))
        allocation = (total - (capped_total or 0)) * weight / uncapped_weight
        prev_n_capped = n_capped


def sample_shard_counts(
    quotas: np.ndarray, blocks_per_shard: int, shard: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the per-stratum block counts for all preceding shards combined, and for this shard.

    The shard range is bisected repeatedly. The lower half fills its slots by multinomial draws in proportion to the
    range's remaining blocks, and the upper half gets the rest. Each draw is small, since a single large one would often
    exhaust the small strata and leave their slots to the large ones. Every shard replays the same seeded draws along
    its bisection path, so shards agree without coordination and the quotas are met exactly.
    """
    low = 0
    high = math.ceil(quotas.sum() / blocks_per_shard)
    preceding_counts = np.zeros_like(quotas)
    counts = quotas
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        lower_counts = np.zeros_like(quotas)
        while open_slots := (middle - low) * blocks_per_shard - lower_counts.sum():
            remaining = counts - lower_counts
            sample_size = min(open_slots, math.ceil(remaining.sum() * SHARE_PER_DRAW))
            lower_counts += np.minimum(
                rng.multinomial(sample_size, remaining / remaining.sum()), remaining
            )
        if shard < middle:
            high, counts = middle, lower_counts
        else:
            low = middle
            preceding_counts = preceding_counts + lower_counts
            counts = counts - lower_counts
    return preceding_counts, counts


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of 0 to ``size`` - 1, determined by ``key``.

    Uses the swap-or-not shuffle of Hoang, Morris and Rogaway (2012), which works for any size without a lookup table.
    """

    def swap_or_not(position: Column, round_no: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_no), size) - position, size)
        return when(
            xxhash64(key, round_no, greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return aggregate(
        sequence(lit(1), lit(SHUFFLE_ROUNDS)), index.cast("long"), swap_or_not
    )


def mix_sources(docs: DataFrame, config: MixConfig) -> Mixture:
    """Plan a deterministic mix in which each source contributes its target, rounded to a whole word.

    Blocks are full, except the last of each pass over a source. Null is treated as a regular source, and a null or
    blank text has size 0 and is never sampled. A long text spans multiple blocks. Duplicate rows and rows with a null
    id are separate documents, and empty input gives an empty mix. Columns other than ``doc_id``, ``source`` and
    ``text`` are ignored.
    """
    block_words = config.block_words
    doc_sizes = docs.select(
        "doc_id",
        "source",
        _row_key().alias("row_key"),
        word_count("text").alias("size"),
    )
    doc_sizes = checkpoint_to_shared_folder(
        doc_sizes.withColumn("row_no", monotonically_increasing_id())
    )
    sources = _compute_source_quotas(doc_sizes, config)

    # Find the blocks that each document overlaps. Wrapping the join key in a struct makes the join null-safe.
    source_key = struct("source").alias("name")
    targets = sources.select(source_key, "source_no", "source_size", "target")
    docs_with_targets = broadcast_or_salted_join(
        doc_sizes.select("*", source_key), targets, ["name"], "row_no"
    ).drop("name")
    doc_offsets = with_running_totals(
        docs_with_targets,
        ["source_no"],
        ["row_key", "row_no"],
        running={"end": col("size")},
    )
    doc_start = col("end") - col("size")
    doc_end = col("end")
    blocks = explode(
        sequence(floor(doc_start / block_words), floor((doc_end - 1) / block_words))
    )
    doc_blocks = doc_offsets.filter(col("size") > 0).select(
        *doc_sizes.columns, "source_no", "end", blocks.alias("block")
    )

    # Assign a block to each output slot.
    source_goals = sources.select("source_no", "source_size", "goal", "n_blocks")
    draws = broadcast_or_salted_join(
        _assign_slots_to_sources(sources, config), source_goals, ["source_no"], "draw"
    )
    seed = lit(config.seed)
    source_size = col("source_size")
    pass_no = floor(col("draw") / col("n_blocks"))
    index_in_pass = col("draw") % col("n_blocks")
    # Permute only full blocks. The partial block ends each pass, so the index determines the words sampled so far.
    n_full_blocks = floor(source_size / block_words)
    block = when(
        index_in_pass < n_full_blocks,
        permute_index(
            index_in_pass, n_full_blocks, xxhash64(seed, "source_no", pass_no)
        ),
    )
    remaining_words = (
        least(source_size, col("goal") - pass_no * source_size)
        - index_in_pass * block_words
    )
    slots = checkpoint_to_shared_folder(
        draws.select(
            "shard",
            permute_index(col("place"), col("n_slots"), xxhash64(seed, "shard")).alias(
                "slot"
            ),
            "source_no",
            pass_no.alias("pass_no"),
            block.otherwise(index_in_pass).alias("block"),
            least(lit(block_words), remaining_words).alias("filled"),
        )
    )

    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_end, block_start + col("filled"))
    # Spark estimates the size of slots from the few shard rows that generate it, and would broadcast it without the hint.
    spans = (
        doc_blocks.join(slots.hint("merge"), ["source_no", "block"])
        .filter(span_start < span_end)
        .select(
            "shard",
            "slot",
            (span_start - block_start).alias("offset"),
            "pass_no",
            (span_start - doc_start).alias("first_word"),
            (span_end - span_start).alias("n_words"),
            *doc_sizes.columns,
        )
    )
    return Mixture(
        docs_with_targets.select(
            "row_no", "doc_id", "source", "size", "source_size", "target"
        ),
        spans,
    )


def _compute_source_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source, numbered in code point order, with its word ``goal`` and block ``quota``."""
    totals = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = with_running_totals(
        totals.withColumn("is_null", isnull("source")), [], ["is_null", "source"]
    )
    sources = sources.select(
        "source", (col("position") - 1).alias("source_no"), "source_size"
    )
    if isinstance(config.weights, Mapping):
        names = pa.array(list(config.weights), pa.string())
        weights = np.array(list(config.weights.values()), float)
        source_weights = doc_sizes.sparkSession.createDataFrame(
            pa.table({"name": names, "weight": weights})
        )
        sources = sources.join(
            source_weights, col("source").eqNullSafe(col("name")), "left"
        ).drop("name")
    else:
        weights = lit([float(weight) for weight in config.weights] or [0.0])
        sources = sources.withColumn(
            "weight", get(weights, (col("source_no") % F.size(weights)).cast("int"))
        )
    size, goal = col("source_size"), col("goal")
    sources = checkpoint_to_shared_folder(
        sources.fillna({"weight": 0.0}).withColumn("cap", config.max_passes * size)
    )
    sources = allocate_capped_targets(
        sources, config.volume * (sources.agg(F.sum(size)).first()[0] or 0)
    )

    n_blocks = ceil(size / config.block_words)
    full_passes = floor(goal / greatest(size, lit(1)))
    return sources.withColumn("goal", rint("target").cast("long")).withColumns(
        {
            "n_blocks": n_blocks,
            "quota": full_passes * n_blocks
            + ceil((goal - full_passes * size) / config.block_words),
            "stratum": col("source_no") % NUM_STRATA,
        }
    )


def _assign_slots_to_sources(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Assign a ``source_no`` and a per-source ``draw`` number to each ``place`` among a ``shard``'s ``n_slots``."""
    strata = (
        sources.groupBy("stratum")
        .agg(F.sum("quota").alias("quota"), count("*").alias("members"))
        .collect()
    )
    quotas = np.array([stratum.quota for stratum in sorted(strata)], np.int64)
    blocks_per_shard = config.blocks_per_shard
    seed = config.seed

    def sample_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (
            shard_id for batch in batches for shard_id in batch["id"].to_pylist()
        ):
            preceding_counts, counts = sample_shard_counts(
                quotas, blocks_per_shard, shard, seed
            )
            yield pa.record_batch(
                {
                    "shard": np.full(counts.sum(), shard),
                    "n_slots": np.full(counts.sum(), counts.sum()),
                    "place": np.arange(counts.sum()),
                    "stratum": np.repeat(np.arange(len(counts)), counts),
                    "draw": arrays.concat_ranges(preceding_counts, counts),
                }
            )

    shards = sources.sparkSession.range(math.ceil(quotas.sum() / blocks_per_shard))
    draws = shards.mapInArrow(
        sample_slots, "shard long, n_slots long, place long, stratum long, draw long"
    )
    if all(stratum.members == 1 for stratum in strata):
        return draws.withColumnRenamed("stratum", "source_no")
    assigned_draws = draws.join(
        _assign_draws_to_sources(sources, seed).hint("merge"), ["stratum", "draw"]
    )
    return checkpoint_to_shared_folder(
        assigned_draws.select(
            "shard",
            "n_slots",
            "place",
            "source_no",
            (col("position") - 1).alias("draw"),
        )
    )


def _assign_draws_to_sources(sources: DataFrame, seed: int) -> DataFrame:
    """Assign each ``draw`` of a ``stratum`` to a source, with its ``position`` among that source's draws.

    A source gets one index (``lot``) per block of its quota, and a keyed permutation of the stratum's indices gives
    the draw order.
    """
    active_sources = sources.filter(col("quota") > 0).select(
        "stratum", "source_no", "quota"
    )
    active_sources = with_running_totals(
        active_sources, ["stratum"], ["source_no"], running={"lots": col("quota")}
    )
    first_index = col("lots") - col("quota")
    last_index = col("lots") - 1
    chunk_start = col("run")
    # Split each index range into chunks so that a large source is exploded across many tasks.
    chunks = active_sources.withColumn(
        "run", explode(sequence(first_index, last_index, lit(LOTS_PER_ROW)))
    )
    chunks = chunks.repartition(task_count(sources.sparkSession), "source_no", "run")
    indices = chunks.withColumn(
        "lot",
        explode(
            sequence(chunk_start, least(chunk_start + LOTS_PER_ROW - 1, last_index))
        ),
    )
    draw = permute_index(
        col("lot"), col("lots_total"), xxhash64(lit(seed), lit("lots"), "stratum")
    )
    return with_running_totals(
        indices.select("stratum", "source_no", draw.alias("draw")),
        ["source_no"],
        ["draw"],
    )


def build_mixed_blocks(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build one row per block for a data loader: ``shard``, ``slot``, ``source``, ``words`` and their ``doc_ids``."""
    span = struct("shard", "slot", "offset", "first_word", "n_words")
    spans_by_doc = mixture.spans.groupBy("row_no", "row_key").agg(
        collect_list(span).alias("spans")
    )
    texts = docs.select(
        _row_key().alias("row_key"), "doc_id", "source", "text"
    ).dropDuplicates(["row_key"])
    spans_with_words = let(
        regexp_extract_all("text", lit(WORD), 0),
        lambda words: transform(
            "spans",
            lambda s: s.withField("words", F.slice(words, s.first_word + 1, s.n_words)),
        ),
    )
    return (
        texts.join(spans_by_doc, "row_key")
        .select("doc_id", "source", inline(spans_with_words))
        .groupBy("shard", "slot", "source")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "words"))).alias("parts")
        )
        .withColumns({"words": flatten("parts.words"), "doc_ids": col("parts.doc_id")})
        .drop("parts")
    )


def build_mixed_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build one row per document span in the mix, with the columns of ``docs``.

    Each row holds a contiguous substring of the text, including the whitespace after its last word, or the original
    text if the span covers the whole document. Sorting by ``shard``, ``slot`` and ``offset``, which overwrite any input
    columns of those names, gives the sampled order.
    """
    span = struct(*POSITION_COLUMNS, "first_word", "n_words")
    spans_by_doc = mixture.spans.groupBy("row_no", "row_key", "size").agg(
        collect_list(span).alias("spans")
    )
    texts = docs.select(
        _row_key().alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])

    def build_span_row(span: Column, words: Column) -> Column:
        span_text = array_join(F.slice(words, span.first_word + 1, span.n_words), "")
        row = col("row").withField(
            "text",
            when(span.n_words == col("size"), col("row.text")).otherwise(span_text),
        )
        for name in POSITION_COLUMNS:
            row = row.withField(name, span[name])
        return row

    has_partial_span = array_min("spans.n_words") < col("size")
    words = when(
        has_partial_span, regexp_extract_all("row.text", lit(WORD_AND_SPACE), 0)
    )
    span_rows = let(
        words,
        lambda words: transform("spans", lambda span: build_span_row(span, words)),
    )
    return texts.join(spans_by_doc, "row_key").select(inline(span_rows))


def _row_key() -> Column:
    """Build a content-based join key that also sorts rows pseudorandomly. The struct makes joins null-safe."""
    return struct(
        xxhash64("doc_id", "source", isnull("source"), "text").alias("content"),
        "doc_id",
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words that the default mix samples from each document (``taken``), including repeats."""
    mixture = mix_sources(
        spark.read.parquet(f"{folder}/documents.parquet"), DEFAULT_MIX_CONFIG
    )
    sampled_counts = mixture.spans.groupBy("row_no").agg(
        F.sum("n_words").alias("taken"), count("*").alias("n_blocks")
    )
    return (
        mixture.documents.join(sampled_counts, "row_no", "left")
        .fillna(0, ["taken", "n_blocks"])
        .select(
            "doc_id", "size", "source_size", "target", "taken", "source", "n_blocks"
        )
    )
