"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are compared by the cosine similarity of their TF-IDF vectors over all terms. Toxic and non-toxic texts differ in
only a few words, so each term's weight is also scaled using a lower confidence bound on its odds ratio, floored at 1
(supervised term weighting, after Lan et al., "Supervised and Traditional Term Weighting Methods for Automatic Text
Categorization", 2009). The search is exact and uses a block-max inverted index (Ding and Suel, "Faster Top-k Document
Retrieval Using Block-Max Indexes", 2011). Neighbours cast distance-weighted votes, which are calibrated to a
probability by Platt scaling fitted on out-of-fold votes.

The training examples are a bounded sample, so the model is small and the corpus is scanned but never shuffled.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    crc32,
    explode,
    lit,
    octet_length,
    struct,
    xxhash64,
)

from sheetpress.llm import text_arrays as arrays
from sheetpress.llm.columns import resolve_output_columns
from sheetpress.llm.near_duplicates import MinHash, sketch_documents
from sheetpress.workspace import checkpoint_to_shared_folder

# A word is a lower-cased run of ASCII letters, ASCII digits and non-ASCII characters.
IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Each word is a term. Words at least this long also yield a stem: a prefix of this length followed by a hyphen.
STEM_LENGTH = 4
# Z-score for the Wilson lower bound on a term's toxic rate, so that chance correlations get no extra weight.
WILSON_Z_SCORE = 3.0
# Candidate exponents for the odds ratio in a term's weight; cross-validation selects one.
TERM_WEIGHT_EXPONENTS = (1.0, 1.5)
# Minimum odds ratio for a term to be reported as indicative of toxicity.
INDICATIVE_ODDS_RATIO = 5.0
EXAMPLES_PER_BLOCK = 128
# A posting list counts as long if it contains at least this fraction of all examples.
LONG_LIST_SHARE = 1 / 16
QUERIES_PER_BATCH = 128
NUM_FOLDS = 5
# Prior intercept and slope for Platt scaling.
PLATT_PRIOR = (-2.0, 1.0)

SCORE_COLUMNS = "score double, terms array<string>, evidence array<struct<doc_id: long, similarity: double, toxic: boolean>>"


class BlockMaxIndex:
    """Exact nearest-neighbour index over sparse vectors with positive weights, given as (row, term, weight) entries.

    Short posting lists are scanned in full. The few long lists hold most postings and are split into blocks of rows,
    each storing its maximum weight. This gives an upper bound on a block's scores, so a query evaluates the block with
    the highest bound first, then only those that can still change its result. All queries that need a block are
    evaluated in one matrix product. ``blocks_opened`` counts the (query, block) pairs evaluated.
    """

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        self.n_blocks = rows.max(initial=0) // EXAMPLES_PER_BLOCK + 1
        self.blocks_opened = 0
        n_rows = self.n_blocks * EXAMPLES_PER_BLOCK
        list_lengths = np.bincount(terms, minlength=n_terms)
        self.is_long = list_lengths >= LONG_LIST_SHARE * n_rows
        self.list_no = np.cumsum(self.is_long, dtype=np.int32) - 1

        # Cluster rows by their highest-weighted term to keep the block bounds tight.
        self.row_at = np.argsort(
            self._spread(rows, terms, weights, n_rows).argmax(axis=1), kind="stable"
        )
        positions = np.argsort(self.row_at).astype(np.int32)[rows]
        self.blocks = self._spread(positions, terms, weights, n_rows).reshape(
            self.n_blocks, EXAMPLES_PER_BLOCK, -1
        )
        self.block_max = self.blocks.max(axis=1)

        short_postings = np.flatnonzero(~self.is_long[terms])
        short_postings = short_postings[np.argsort(terms[short_postings])]
        self.places = positions[short_postings]
        self.weights = weights[short_postings]
        self.bounds = arrays.counts_to_offsets(list_lengths * ~self.is_long)

    def nearest(
        self, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows by positive inner product. Input entries must be sorted by query.

        The result is (query, row, product) arrays, sorted by query and descending product; ties go to the smaller row.
        """
        query_ids, query_indices = np.unique(queries, return_inverse=True)
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for start in range(0, len(query_ids), QUERIES_PER_BATCH):
            batch = slice(
                *np.searchsorted(query_indices, [start, start + QUERIES_PER_BATCH])
            )
            scores = self._products(
                query_indices[batch] - start, terms[batch], weights[batch], k
            )
            hit_queries, positions = np.divmod(
                np.flatnonzero(scores > _top_k_thresholds(scores, k)), scores.shape[1]
            )
            # Round so that floating-point summation order does not affect tie-breaking.
            rows = self.row_at[positions]
            products = scores[hit_queries, positions].round(12)
            counts = np.bincount(hit_queries)
            top_k_slots = arrays.concat_ranges(
                arrays.counts_to_offsets(counts)[:-1], np.minimum(counts, k)
            )
            top_k = np.lexsort((rows, -products, hit_queries))[top_k_slots]
            results.append(
                (query_ids[start + hit_queries[top_k]], rows[top_k], products[top_k])
            )
        return tuple(map(np.concatenate, zip(*results)))

    def _products(
        self, queries: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> np.ndarray:
        """Compute inner products by query and row position. Those outside a query's top ``k`` may be underestimated."""
        n_queries = queries[-1] + 1
        starts = self.bounds[terms]
        scores = np.zeros((n_queries, len(self.row_at)))
        dense_queries = self._spread(queries, terms, weights, n_queries)
        lengths = self.bounds[terms + 1] - starts
        for query, span in enumerate(
            starmap(slice, pairwise(np.searchsorted(queries, np.arange(n_queries + 1))))
        ):
            postings = arrays.concat_ranges(starts[span], lengths[span])
            contributions = self.weights.take(postings) * weights[span].repeat(
                lengths[span]
            )
            scores[query] = np.bincount(
                self.places.take(postings), contributions, len(self.row_at)
            )
        block_scores = scores.reshape(n_queries, self.n_blocks, EXAMPLES_PER_BLOCK)
        upper_bounds = block_scores.max(axis=2) + dense_queries @ self.block_max.T

        def evaluate_blocks(mask: np.ndarray) -> None:
            self.blocks_opened += np.count_nonzero(mask)
            for block in np.flatnonzero(mask.any(axis=0)):
                query_indices = np.flatnonzero(mask[:, block])
                block_scores[query_indices, block] += (
                    dense_queries[query_indices] @ self.blocks[block].T
                )

        is_best_block = np.arange(self.n_blocks) == upper_bounds.argmax(
            axis=1, keepdims=True
        )
        evaluate_blocks(is_best_block)
        evaluate_blocks(~is_best_block & (upper_bounds > _top_k_thresholds(scores, k)))
        return scores

    def _spread(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Convert the entries of the long posting lists to a dense matrix with ``n_rows`` rows."""
        long_postings = np.flatnonzero(self.is_long[terms])
        matrix = np.zeros((n_rows, max(self.list_no[-1] + 1, 1)))
        matrix[rows[long_postings], self.list_no[terms[long_postings]]] = weights[
            long_postings
        ]
        return matrix


def _top_k_thresholds(scores: np.ndarray, k: int) -> np.ndarray:
    """Return each row's ``k``-th largest score minus a small tolerance, floored at 0."""
    kth_index = max(scores.shape[1] - k, 0)
    return np.maximum(
        np.partition(scores, kth_index, axis=1)[:, kth_index, None] - 1e-9, 0
    )


@dataclass(frozen=True)
class TermCounts:
    """A sparse document-term count matrix for ``n_texts`` texts, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    counts: np.ndarray
    n_texts: int

    def unit_vectors(
        self, term_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the (row, term, weight) entries of the L2-normalised vectors, using log-scaled term frequencies."""
        weights = (1 + np.log(self.counts)) * term_weights[self.terms]
        return (
            self.rows,
            self.terms,
            weights / np.sqrt(np.bincount(self.rows, weights**2))[self.rows],
        )

    def only(self, row_mask: np.ndarray) -> "TermCounts":
        """Return a matrix of the same shape in which rows not selected by ``row_mask`` are empty."""
        entry_mask = row_mask[self.rows]
        return TermCounts(
            self.rows[entry_mask],
            self.terms[entry_mask],
            self.counts[entry_mask],
            self.n_texts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Examples are indexed in id order.

    ``vocabulary`` holds the sorted hashes of all terms in the examples. Per-term arrays have one extra slot for
    out-of-vocabulary terms, which match no example and contribute to a text's norm with a document frequency of 1.
    """

    vocabulary: np.ndarray
    term_weights: np.ndarray
    is_telling: np.ndarray
    emphasis_power: float
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    curve: tuple[float, float] = PLATT_PRIOR

    def vote(self, term_counts: TermCounts) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's log ratio of toxic to non-toxic votes, and its nearest neighbours."""
        queries, examples, cosines = self.index.nearest(
            *term_counts.unit_vectors(self.term_weights), self.neighbours
        )
        # Weight votes by similarity / distance, smoothed so that an exact match has weight 20 rather than infinity.
        votes = cosines / (1.05 - cosines)
        is_toxic = self.is_toxic[examples]
        toxic, non_toxic = (
            np.bincount(queries, votes * mask, term_counts.n_texts)
            for mask in (is_toxic, ~is_toxic)
        )
        evidence = pa.StructArray.from_arrays(
            [self.example_ids[examples], cosines, is_toxic],
            ["doc_id", "similarity", "toxic"],
        )
        offsets = np.searchsorted(queries, np.arange(term_counts.n_texts + 1)).astype(
            np.int32
        )
        return np.log1p(toxic) - np.log1p(non_toxic), pa.ListArray.from_arrays(
            offsets, evidence
        )


def count_terms(texts: pa.Array) -> tuple[TermCounts, pa.Array]:
    """Tokenise the texts and return their term counts and the term strings, ordered by term index."""
    data, offsets = arrays.flatten_with_newlines(pc.utf8_lower(texts))
    starts, ends = arrays.word_spans(data, IS_WORD_BYTE)
    words = arrays.to_binary_array(
        data[IS_WORD_BYTE.take(data)], arrays.counts_to_offsets(ends - starts)
    ).dictionary_encode()
    unique_words = words.dictionary.cast(pa.string())
    word_indices = words.indices.to_numpy()
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(unique_words, 0, STEM_LENGTH), "-", ""
    )
    stems = pc.if_else(
        pc.greater_equal(pc.utf8_length(unique_words), STEM_LENGTH), stems, None
    ).dictionary_encode()
    stem_indices = stems.indices.fill_null(-1).to_numpy().take(word_indices)

    row_keys = (
        np.arange(len(texts)).repeat(np.diff(np.searchsorted(starts, offsets))) << 32
    )
    keys = np.append(
        row_keys + word_indices,
        (row_keys + len(unique_words) + stem_indices)[stem_indices >= 0],
    )
    keys, counts = np.unique(keys, return_counts=True)
    term_counts = TermCounts(keys >> 32, keys & 0xFFFFFFFF, counts, len(texts))
    return term_counts, pa.concat_arrays([unique_words, stems.dictionary])


def term_hashes(term_strings: pa.Array) -> np.ndarray:
    """Return the 64-bit hashes that identify terms across batches."""
    data, offsets = arrays.flatten_bytes(term_strings)
    return arrays.span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64)


def lookup_term_indices(term_strings: pa.Array, vocabulary: np.ndarray) -> np.ndarray:
    """Return each term's vocabulary index, or ``len(vocabulary)`` for an out-of-vocabulary term."""
    hashes = term_hashes(term_strings)
    order = np.argsort(hashes)
    indices = np.empty(len(hashes), np.int64)
    indices[order] = np.searchsorted(vocabulary, hashes[order])
    is_known = (
        vocabulary.take(indices, mode="clip") == hashes if len(vocabulary) else False
    )
    return np.where(is_known, indices, len(vocabulary))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 2048,
    max_bytes: int = 2**23,
    neighbours: int = 15,
) -> ToxicityModel:
    """Fit a model on a sample of ``labels`` (``doc_id``, ``toxic`` 0 or 1), selected by a hash of the id.

    Each class contributes at most ``max_examples`` examples and ``max_bytes`` of text in total, and scores are
    corrected for the true class proportions. Document frequencies come from all of ``docs``. Labels with a null id, a
    null value or no matching document are ignored, and conflicting labels resolve to toxic. For duplicate ids, the
    lexicographically greatest text is used. Near-duplicates count as one example; otherwise every rare word in a
    heavily duplicated text would appear to predict its label. Empty tables produce a model that flags nothing.
    """
    examples, prior_correction = _sample_examples(docs, labels, max_examples, max_bytes)
    example_ids, is_toxic, matrix, vocabulary = _term_matrix(examples)
    idf = _inverse_document_frequencies(docs, vocabulary)
    pa.default_memory_pool().release_unused()

    def build_model(train_mask: np.ndarray, exponent: float) -> ToxicityModel:
        train_counts = matrix.only(train_mask)
        odds = _odds_ratio_lower_bounds(
            train_counts, is_toxic & train_mask, ~is_toxic & train_mask, len(idf)
        )
        weights = idf * odds**exponent
        index = BlockMaxIndex(*train_counts.unit_vectors(weights), len(idf))
        return ToxicityModel(
            vocabulary,
            weights,
            odds >= INDICATIVE_ODDS_RATIO,
            exponent,
            index,
            example_ids,
            is_toxic,
            neighbours,
        )

    folds = [np.arange(len(example_ids)) % NUM_FOLDS == i for i in range(NUM_FOLDS)]
    trials = []
    for exponent in TERM_WEIGHT_EXPONENTS:
        margins = sum(
            build_model(~fold, exponent).vote(matrix.only(fold))[0] for fold in folds
        )
        intercept, slope = _fit_platt_scaling(margins, is_toxic)
        log_odds = intercept + slope * margins
        trials.append(
            (
                np.sum(np.logaddexp(0, log_odds) - is_toxic * log_odds),
                exponent,
                intercept,
                slope,
            )
        )
    _, exponent, intercept, slope = min(trials)
    return replace(
        build_model(np.ones(len(example_ids), bool), exponent),
        curve=(intercept + prior_correction, slope),
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[DataFrame, float]:
    """Return the sample and its prior correction: the toxic log odds in all labels minus those in the sample."""
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("toxic").isNotNull())
    valid_labels = checkpoint_to_shared_folder(
        valid_labels.groupBy("doc_id").agg(bool_or(col("toxic") == 1).alias("toxic"))
    )
    class_filters = col("toxic"), ~col("toxic")
    toxic, non_toxic = (
        valid_labels.filter(cond)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for cond in class_filters
    )
    sample = checkpoint_to_shared_folder(
        docs.select(col("doc_id").cast("long"), "text")
        .join(broadcast(toxic.union(non_toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("bytes", coalesce(octet_length("text"), lit(0)))
    )
    deduplicated = (
        sketch_documents(
            sample,
            MinHash(shingle_words=3, permutations=64),
            keep=["doc_id", "toxic", "bytes"],
        )
        .select(
            "toxic",
            struct("doc_id", "bytes", F.size("bands").alias("n_bands")),
            explode("bands"),
        )
        .toDF("toxic", "example", "band")
        .groupBy("toxic", "band")
        .agg(F.min("example").alias("example"))
        .groupBy("toxic", "example")
        .count()
        .filter(col("count") == col("example.n_bands"))
        .select(xxhash64("example.doc_id"), "example.doc_id", "toxic", "example.bytes")
    )
    selected = {True: [], False: []}
    remaining_bytes = {True: max_bytes, False: max_bytes}
    for _, doc_id, is_toxic, size in sorted(deduplicated.collect()):
        if size <= remaining_bytes[is_toxic]:
            selected[is_toxic].append(doc_id)
            remaining_bytes[is_toxic] -= size
    ids = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected[True] + selected[False], pa.int64())})
    )
    n_toxic, n_non_toxic = valid_labels.agg(*map(count_if, class_filters)).first()
    correction = (
        math.log(n_toxic / n_non_toxic * len(selected[False]) / len(selected[True]))
        if all(selected.values())
        else 0.0
    )
    return sample.join(broadcast(ids), "doc_id", "left_semi"), correction


def _term_matrix(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, TermCounts, np.ndarray]:
    """Return the examples' sorted ids, labels, document-term matrix and vocabulary."""

    def pack_term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, "text"):
            term_counts, term_strings = count_terms(batch["text"])
            pairs = np.column_stack(
                [term_hashes(term_strings)[term_counts.terms], term_counts.counts]
            ).ravel()
            packed = arrays.to_binary_array(
                pairs, 2 * np.searchsorted(term_counts.rows, np.arange(len(batch) + 1))
            )
            yield batch.select(["doc_id", "toxic"]).append_column("entries", packed)

    table = (
        examples.mapInArrow(
            pack_term_counts, "doc_id long, toxic boolean, entries binary"
        )
        .toArrow()
        .sort_by("doc_id")
    )
    data, offsets = arrays.flatten_bytes(table["entries"].combine_chunks())
    hashes, counts = data.view(np.int64).reshape(-1, 2).T
    vocabulary, terms = np.unique(hashes, return_inverse=True)
    rows = np.arange(len(table)).repeat(np.diff(offsets) // 16)
    matrix = TermCounts(
        *(values.astype(np.int32) for values in (rows, terms, counts)), len(table)
    )
    return table["doc_id"].to_numpy(), table["toxic"].to_numpy(), matrix, vocabulary


def _odds_ratio_lower_bounds(
    matrix: TermCounts, is_toxic: np.ndarray, is_non_toxic: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return each term's toxicity odds ratio at the lower bound of the Wilson score interval, floored at 1."""
    n_pos, n_neg = (
        np.bincount(matrix.terms[mask[matrix.rows]], minlength=n_terms)
        for mask in (is_toxic, is_non_toxic)
    )
    margin = WILSON_Z_SCORE * np.sqrt(
        n_pos * n_neg / np.maximum(n_pos + n_neg, 1) + WILSON_Z_SCORE**2 / 4
    )
    min_rate = (n_pos + WILSON_Z_SCORE**2 / 2 - margin) / (
        n_pos + n_neg + WILSON_Z_SCORE**2
    )
    return np.maximum(
        min_rate / (1 - min_rate) * is_non_toxic.sum() / max(is_toxic.sum(), 1), 1
    )


def _inverse_document_frequencies(
    docs: DataFrame, vocabulary: np.ndarray
) -> np.ndarray:
    """Compute smoothed IDF over all rows. The row count is aggregated in the extra slot after the vocabulary."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(len(vocabulary) + 1, np.int64)
        n_rows = 0
        for batch in arrays.slice_batches_by_bytes(batches, "text"):
            term_counts, term_strings = count_terms(batch["text"])
            frequencies[lookup_term_indices(term_strings, vocabulary)] += np.bincount(
                term_counts.terms
            )
            n_rows += batch.num_rows
        frequencies[-1] = n_rows
        yield pa.record_batch(
            {"term": np.flatnonzero(frequencies), "n": frequencies[frequencies > 0]}
        )

    totals = (
        docs.select("text")
        .mapInArrow(count_doc_frequencies, "term long, n long")
        .groupBy("term")
        .agg(F.sum("n"))
        .toArrow()
    )
    frequencies = np.bincount(
        *(column.to_numpy() for column in totals.columns), len(vocabulary) + 1
    )
    return 1 + np.log((1 + frequencies[-1]) / (1 + np.append(frequencies[:-1], 1)))


def _fit_platt_scaling(
    margins: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the intercept and slope using damped Newton steps, with weak L2 regularisation towards ``PLATT_PRIOR``."""
    features = np.column_stack([np.ones(len(margins)), margins])
    coefs = np.array(PLATT_PRIOR)
    reg_strength = 0.5
    for _ in range(60):
        probs = 1 / (1 + np.exp(-features @ coefs))
        gradient = features.T @ (probs - is_toxic) + reg_strength * (
            coefs - PLATT_PRIOR
        )
        step = np.linalg.solve(
            (features.T * probs * (1 - probs)) @ features + reg_strength * np.eye(2),
            gradient,
        )
        coefs -= step / max(1, 2 * np.abs(step).max())
    return float(coefs[0]), float(coefs[1])


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns, a ``score`` from 0 to 1, the indicative ``terms`` found, and the ``evidence``.

    The evidence lists the nearest examples by descending similarity, with ties broken by smaller id. Each row is scored
    independently on its full ``text``, including duplicate rows and rows with a null id. Empty input gives empty
    output. A text that shares no term with any example, such as a null or empty one, has no evidence and scores 0.
    Other columns are ignored, and output columns replace ``keep`` columns of the same name.
    """
    keep, schema = resolve_output_columns(docs, keep, SCORE_COLUMNS)
    # The sample limits bound the model's size. Broadcast it so it is loaded once per worker, not once per task.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        for batch in arrays.slice_batches_by_bytes(batches, "text"):
            counts, term_strings = count_terms(batch["text"])
            vocab_counts = replace(
                counts,
                terms=lookup_term_indices(term_strings, model.vocabulary)[counts.terms],
            )
            margins, evidence = model.vote(vocab_counts)
            probs = 1 / (1 + np.exp(-model.curve[0] - model.curve[1] * margins))
            is_indicative = model.is_telling[vocab_counts.terms]
            indicative = pa.record_batch(
                {
                    "row": counts.rows[is_indicative],
                    "term": term_strings.take(counts.terms[is_indicative]),
                }
            )
            terms = indicative.sort_by([("row", "ascending"), ("term", "ascending")])[
                "term"
            ]
            offsets = np.searchsorted(
                counts.rows[is_indicative], np.arange(batch.num_rows + 1)
            ).astype(np.int32)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in keep},
                    "score": np.where(
                        evidence.value_lengths().to_numpy() > 0, probs, 0.0
                    ),
                    "terms": pa.ListArray.from_arrays(offsets, terms),
                    "evidence": evidence,
                }
            )

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        score_batches, schema
    )


def is_held_out(doc_id: Column) -> Column:
    """Return true for the 20% of ids whose labels are held out for evaluation, or null for a null id."""
    return crc32(doc_id.cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a model without the held-out labels and score every document; ``predicted`` is 1 for scores >= 0.5."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(~is_held_out(col("doc_id"))))
    return score_toxicity(docs, model).select(
        "doc_id",
        is_held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "terms",
        "evidence",
    )
