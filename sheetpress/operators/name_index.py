"""An inverted index that retrieves every name that could meet a score threshold, without a full scan.

The threshold bounds the number of unmatched characters between two normalized names, which gives two lossless filters:

- Number the occurrences of each character, so that ``ana`` is (a, 1), (a, 2) and (n, 1). If at most d characters of the
  query are unmatched, a matching name contains at least one of any d + 1 of them.
- Split the query into non-overlapping n-grams. An unmatched character in either name breaks at most one n-gram, so
  with e unmatched characters a matching name contains at least one of any e + 1 n-grams.

Characters form one token family, and each n-gram length and offset forms another. A search takes the rarest tokens it
needs from each family and probes the family with the fewest postings (prefix filtering: Chaudhuri, Ganti and Kaushik,
"A Primitive Operator for Similarity Joins in Data Cleaning", 2006). At high thresholds, n-grams distinguish names of
the same script and length; characters still work at thresholds so low that every n-gram may be broken.

False positives are pruned before scoring. An n-gram cannot shift by more than the number of unmatched characters
(positional filtering), and when probing one extra token is cheap, a name must match two.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    floor,
    get,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from sheetpress.functions.expressions import built_once
from sheetpress.operators.pruning import prefilter_by_keys
from sheetpress.operators.scoring import build_tiles
from sheetpress.workspace import checkpoint_to_shared_folder, task_count

NGRAM_LENGTHS = (3, 4, 6)
# Processing a posting costs many times more than scanning a name, so the index only serves searches
# that need at most a few postings plus a small fraction of their sheet's size.
FEW_POSTINGS = 64
SHEET_SHARE = 1 / 16

_CHARACTER_FAMILY = 0


class NameIndex:
    """Inverted index over materialized ``names``: rows of ``sheet_id`` and a ``candidate`` with ``col_no`` and ``form``.

    Only the token frequencies are checkpointed. Postings are recomputed for the tokens that a search probes.
    """

    def __init__(self, names: DataFrame, tile_size: int):
        self._names, self._tile_size = names, tile_size
        candidates = names.select("sheet_id", "candidate.*").withColumn(
            "length", F.length("form")
        )
        tokens = candidates.select("col_no", "length", inline(_tokens()))
        self._postings = tokens.select(
            struct("col_no", "length", "start").alias("candidate"), "token"
        )
        self._frequencies = checkpoint_to_shared_folder(
            self._postings.groupBy("token").agg(count("*").alias("postings"))
        )

    def probes(self, searches: DataFrame) -> DataFrame:
        """Add the ``tokens`` to probe. Any name scoring at least ``bar`` contains one of them, or two if ``needs_two``.

        ``searches`` has the columns ``search_no``, ``sheet_id``, ``names`` (the sheet's name count), ``form`` and
        ``bar`` (the score threshold). Searches with too many ``postings`` to benefit from the index are dropped.
        """
        threshold = col("bar")
        # A score half a point below the threshold still rounds up to it.
        scaled_slack = 2 * F.length("form").cast("long") * (201 - 2 * threshold)
        searches = searches.filter(threshold > 0).withColumns(
            {
                "own_unmatched": floor(scaled_slack / (401 - 2 * threshold)),
                "unmatched": floor(scaled_slack / (2 * threshold - 1)),
            }
        )
        prefix_length = 1 + when(
            col("family") == _CHARACTER_FAMILY, col("own_unmatched")
        ).otherwise(col("unmatched"))
        families = (
            searches.select(
                "search_no", "own_unmatched", "unmatched", inline(_tokens())
            )
            .join(self._frequencies, "token", "left")
            .fillna({"postings": 0})
            .groupBy("search_no", "family", prefix_length.alias("needed"))
            .agg(
                sort_array(collect_list(struct("postings", "token", "start"))).alias(
                    "rarest"
                )
            )
            .filter(size("rarest") >= col("needed"))
        )

        def count_postings(tokens: Column) -> Column:
            return aggregate(
                tokens["postings"], lit(0).cast("long"), lambda acc, x: acc + x
            )

        prefix_length = col("needed").cast("int")
        next_is_cheap = get("rarest", prefix_length)["postings"] <= 2 * count_postings(
            F.slice("rarest", 1, prefix_length)
        )
        families = families.withColumn("needs_two", coalesce(next_is_cheap, lit(False)))
        prefixes = families.withColumn(
            "tokens", F.slice("rarest", 1, prefix_length + col("needs_two").cast("int"))
        )
        cheapest = F.min(
            struct(
                count_postings(col("tokens")).alias("postings"), "tokens", "needs_two"
            )
        )
        best_prefixes = (
            prefixes.groupBy("search_no")
            .agg(cheapest.alias("cheapest"))
            .select("search_no", "cheapest.*")
        )
        is_selective = col("postings") <= FEW_POSTINGS + SHEET_SHARE * col("names")
        return searches.join(best_prefixes, "search_no").filter(is_selective)

    def candidate_tiles(self, probes: DataFrame) -> DataFrame:
        """Build tiles that pair each of the materialized ``probes`` exactly once with every name that passes its filters.

        Tokens are shuffled with numeric metadata only, and a token that is frequent on either side is spread across
        many tasks to avoid skew.
        """
        search_columns = ["search_no", "length", "bar", "unmatched", "needs_two"]
        query_tokens = probes.withColumn(
            "length", F.length("form").cast("long")
        ).select(*search_columns, inline("tokens"))
        query_tokens = query_tokens.select(
            struct(*search_columns, "token", "start").alias("typed"), "token"
        )
        members = query_tokens.unionByName(
            prefilter_by_keys(self._postings, query_tokens, ["token"]),
            allowMissingColumns=True,
        )
        length = col("length")
        start = col("start")
        occurrence_hash = xxhash64("token", "start")

        def passes_filters(posting: Column) -> Column:
            # Length filter: at best, every character of the shorter name matches.
            has_compatible_length = 400 * least(length, posting["length"]) >= (
                2 * col("bar") - 1
            ) * (length + posting["length"])
            left_shift = posting["start"] - start
            right_shift = (posting["length"] - posting["start"]) - (length - start)
            return has_compatible_length & (
                start.isNull()
                | (F.abs(left_shift) + F.abs(right_shift) <= col("unmatched"))
            )

        candidate_pairs = (
            build_tiles(members.withColumnRenamed("token", "bucket"), self._tile_size)
            .select(inline("typed"), "candidate")
            .withColumn(
                "col_no", explode(F.filter("candidate", passes_filters)["col_no"])
            )
            .groupBy("search_no", "col_no")
            .agg(
                (
                    ~bool_or("needs_two")
                    | (F.min(occurrence_hash) < F.max(occurrence_hash))
                ).alias("has_enough")
            )
            .filter(col("has_enough"))
        )
        block_counts = probes.select(
            "search_no",
            "sheet_id",
            ceil(col("postings") / self._tile_size).alias("blocks"),
        )
        candidate_blocks = (
            candidate_pairs.join(block_counts, "search_no")
            .join(
                self._names.withColumn("col_no", col("candidate.col_no")),
                ["sheet_id", "col_no"],
            )
            .groupBy(
                "search_no", pmod(xxhash64("col_no"), col("blocks")).alias("block")
            )
            .agg(sort_array(collect_list("candidate")).alias("candidate"))
        )
        queries = probes.select(
            "search_no", array(struct("search_no", "form")).alias("typed")
        )
        tiles = candidate_blocks.join(queries, "search_no").repartition(
            task_count(probes.sparkSession), "search_no", "block"
        )
        return tiles.select("typed", "candidate")


@built_once
def _tokens() -> Column:
    """Tokenize ``form`` into a struct of ``family``, ``token`` and ``start`` for each n-gram and character.

    ``start`` is null for characters. Tokens are hashed together with the ``sheet_id``.
    """

    def build_token(family: Column, start: Column, *parts: Column) -> Column:
        return struct(
            family.alias("family"),
            xxhash64("sheet_id", *parts).alias("token"),
            start.alias("start"),
        )

    def build_char_tokens(char_run: Column) -> Column:
        occurrences = sequence(lit(1), F.length(char_run))
        null_start = lit(None).cast("int")
        return transform(
            occurrences,
            lambda i: build_token(
                lit(_CHARACTER_FAMILY), null_start, F.ascii(char_run), i
            ),
        )

    def build_ngram_tokens(length: int) -> Column:
        # N-grams that start a multiple of their length apart do not overlap.
        ngrams = regexp_extract_all("form", lit(f"(?=(.{{{length}}}))."), 1)
        return transform(
            ngrams,
            lambda ngram, start: build_token(
                100 * length + start % length, start, ngram
            ),
        )

    sorted_chars = array_join(sort_array(regexp_extract_all("form", lit("."), 0)), "")
    char_tokens = flatten(
        transform(
            regexp_extract_all(sorted_chars, lit(r"(.)\1*+"), 0), build_char_tokens
        )
    )
    return concat(char_tokens, *map(build_ngram_tokens, NGRAM_LENGTHS))
