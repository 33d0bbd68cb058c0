"""Near-duplicate detection with b-bit MinHash (Li and König, "b-Bit Minwise Hashing", 2010).

1. Compute each text's LSH band keys and a signature that packs the low bits of its MinHash values. Deduplicate
   identical shingle sets.
2. Compare the signature bits of sets that share a band, in small tiles. Sets that may be similar become candidates,
   as do all members of a bucket that is too large for one tile.
3. Re-read only the candidates and verify each against one other on the full shingle sets. This connects most
   near-duplicate groups with one comparison per document.
4. Where candidates remain in different components, apply an exact prefix filter to find those that could still match.
   This prunes templated texts and nearby but distinct clusters. Compare the rest in tiles of bounded size.

No step materializes all pairs of a group or drops a pair that could match. Cost is superlinear only where many texts
have pairwise similarity just below the threshold and no rare shingles to distinguish them.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    struct,
    substr,
    when,
    xxhash64,
)

from sheetpress.llm import linking, prefix_filter
from sheetpress.llm import text_arrays as arrays
from sheetpress.llm.columns import resolve_output_columns
from sheetpress.operators.components import connected_components
from sheetpress.operators.pruning import MAX_BROADCAST_KEYS, prefilter_by_keys
from sheetpress.workspace import checkpoint_to_shared_folder

# Probability that two sets exactly at the threshold share no band. It falls steeply as similarity increases.
FALSE_NEGATIVE_RATE = 1e-5
# Approximate number of signatures per tile.
SIGNATURES_PER_TILE = 64
# Approximate number of full sets per chunk; a large set counts once per SHINGLES_PER_WEIGHT shingles.
CHUNK_WEIGHT = 512
SHINGLES_PER_WEIGHT = 1024


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and sketching parameters. ``permutations`` must be a multiple of 64."""

    shingle_words: int = 5
    min_percent: int = 80
    permutations: int = 256
    bits: int = 2

    @property
    def band_rows(self) -> int:
        """The largest number of rows per band that meets ``FALSE_NEGATIVE_RATE``, to minimize false positives."""
        threshold = self.min_percent / 100
        valid_band_rows = (
            rows
            for rows in range(1, 33)
            if (1 - threshold**rows) ** (self.permutations // rows)
            <= FALSE_NEGATIVE_RATE
        )
        return max(valid_band_rows, default=1)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair: the threshold minus five standard errors."""
        threshold = self.min_percent / 100
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        return threshold - 5 * math.sqrt(
            match_prob * (1 - match_prob) / self.permutations
        ) / (1 - collision_prob)

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as one flat array, plus per-text offsets."""
        data, offsets = arrays.flatten_with_newlines(pc.ascii_lower(texts))
        starts, ends = arrays.word_spans(data)
        offsets = np.searchsorted(starts, offsets)
        n_words = np.diff(offsets)
        # Pad non-empty texts that are shorter than one shingle.
        padding = np.maximum(self.shingle_words - n_words, 0) * (n_words > 0)
        word_hashes = np.insert(
            arrays.span_hashes(data, starts, ends), np.repeat(offsets[1:], padding), 0
        )
        shingles, _, counts = arrays.window_hashes(
            word_hashes, arrays.counts_to_offsets(n_words + padding), self.shingle_words
        )
        offsets = arrays.counts_to_offsets(counts)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first_occurrence = np.ones(len(shingles), bool)
        is_first_occurrence[1:] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets[:-1][counts > 0]] = True
        return (
            shingles[is_first_occurrence],
            arrays.counts_to_offsets(is_first_occurrence)[offsets],
        )

    def minima(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return MinHash values shaped (set, permutation), rehashed to make the low bits independent."""
        values = shingles.astype(np.uint32) | 1
        multipliers = (
            arrays.mix64(np.arange(1, self.permutations + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        permuted = np.empty_like(values)
        minima = np.zeros((len(offsets) - 1, self.permutations), np.uint64)
        for i, multiplier in enumerate(multipliers):
            minima[non_empty, i] = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts
            )
        return arrays.mix64(
            minima + (np.arange(self.permutations, dtype=np.uint64) << 32)
        )

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low bits into signatures shaped (set, bit, word). Each word holds one bit plane of 64 minima."""
        bit_planes = (
            minima.astype(np.uint8)[:, None, :]
            >> np.arange(self.bits, dtype=np.uint8)[:, None]
        ) & 1
        return np.packbits(bit_planes, axis=2).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for random low-bit collisions."""
        n_mismatches = np.bitwise_count(np.bitwise_or.reduce(left ^ right, axis=1)).sum(
            axis=1
        )
        return 1 - n_mismatches / self.permutations / (1 - 0.5**self.bits)

    def by_signature(self, payloads: pa.Array) -> Callable:
        """Return a ``Comparison`` that uses signatures to test whether two sets may be similar."""
        signatures = (
            arrays.flatten_bytes(payloads)[0]
            .view(np.uint64)
            .reshape(len(payloads), self.bits, -1)
        )
        min_estimate = self.least_estimate
        return (
            lambda left, right: self.estimate(signatures[left], signatures[right])
            >= min_estimate
        )

    def by_full_set(self, payloads: pa.Array) -> Callable:
        """Return a ``Comparison`` that checks exact Jaccard similarity. Each payload is a signature, then its shingles."""
        signature_bytes = self.bits * self.permutations // 8
        may_match = self.by_signature(pc.binary_slice(payloads, 0, signature_bytes))
        data, offsets = arrays.flatten_bytes(payloads)
        shingle_sets = [
            data[start + signature_bytes : stop].view(np.uint64)
            for start, stop in pairwise(offsets.tolist())
        ]
        sizes = (np.diff(offsets) - signature_bytes) // 8

        def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            overlap = np.zeros(len(left), np.int64)
            for pair in np.flatnonzero(may_match(left, right)):
                left_set = shingle_sets[left[pair]]
                right_set = shingle_sets[right[pair]]
                overlap[pair] = np.count_nonzero(
                    right_set.take(right_set.searchsorted(left_set), mode="clip")
                    == left_set
                )
            return (overlap > 0) & (
                100 * overlap
                >= self.min_percent * (sizes[left] + sizes[right] - overlap)
            )

        return verify_pairs


def sketch_documents(
    docs: DataFrame, minhash: MinHash, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``n_shingles``, a 128-bit set ``fingerprint``, ``signature`` and ``bands``.

    An added column replaces any ``keep`` column of the same name.
    """
    keep, schema = resolve_output_columns(
        docs,
        keep,
        "n_shingles long, fingerprint binary, signature binary, bands array<long>",
    )
    band_rows = minhash.band_rows
    n_bands = minhash.permutations // band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, "text"):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            minima = minhash.minima(shingles, offsets)
            signatures = minhash.pack(minima)
            bands = (
                minima[:, : n_bands * band_rows]
                .reshape(-1, band_rows)
                .sum(axis=1)
                .view(np.int64)
            )
            prefix_sums = [
                np.cumulative_sum(hashes, include_initial=True)
                for hashes in (shingles, arrays.mix64(shingles))
            ]
            fingerprints = np.column_stack(
                [np.diff(prefix_sum[offsets]) for prefix_sum in prefix_sums]
            )
            row_offsets = np.arange(batch.num_rows + 1, dtype=np.int32)
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in keep},
                    "n_shingles": np.diff(offsets),
                    "fingerprint": arrays.to_binary_array(
                        fingerprints.ravel(), 2 * row_offsets
                    ),
                    "signature": arrays.to_binary_array(
                        signatures.ravel(), signatures[0].size * row_offsets
                    ),
                    "bands": pa.ListArray.from_arrays(n_bands * row_offsets, bands),
                }
            )

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        sketch_batches, schema
    )


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), chunk_weight: int = CHUNK_WEIGHT
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text's set holds its distinct shingles, or its whole
    word sequence if that is shorter than one shingle. Texts share an edge if their Jaccard similarity meets the
    threshold.

    A null or blank text has an empty set and no edges. A row with a null id has no edges and no component, and is
    kept. Rows that share an id form one document with the edges of all their texts, and each row is returned. Texts
    are never truncated, and empty input gives empty output. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    sketches = checkpoint_to_shared_folder(sketch_documents(docs, minhash))
    valid_sketches = sketches.filter(
        (col("n_shingles") > 0) & col("doc_id").isNotNull()
    )
    distinct_sketches = checkpoint_to_shared_folder(
        valid_sketches.groupBy("fingerprint", "n_shingles", "signature", "bands").agg(
            F.min("doc_id").alias("doc_id"), count("*").alias("copies")
        )
    )
    canonical_ids = distinct_sketches.filter(col("copies") > 1).select(
        "fingerprint", col("doc_id").alias("parent")
    )
    duplicate_edges = (
        valid_sketches.select("fingerprint", col("doc_id").alias("node"))
        .join(canonical_ids, "fingerprint")
        .filter(col("node") > col("parent"))
        .select("node", "parent")
    )
    similarity_edges = _find_similarity_edges(
        distinct_sketches, docs, minhash, chunk_weight
    )
    components = connected_components(
        duplicate_edges.union(similarity_edges)
    ).withColumnRenamed("node", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("component", "doc_id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def _find_similarity_edges(
    distinct_sketches: DataFrame, docs: DataFrame, minhash: MinHash, chunk_weight: int
) -> DataFrame:
    """Return edges that give the same components as verifying every pair of ``distinct_sketches`` that shares a band."""
    candidates = checkpoint_to_shared_folder(
        _find_candidate_groups(distinct_sketches, minhash)
    )
    candidate_pairs = checkpoint_to_shared_folder(
        candidates.groupBy("doc_id").agg(F.min("label").alias("partner"))
    )
    shingle_sets = checkpoint_to_shared_folder(
        _build_shingle_sets(docs, candidate_pairs, minhash)
    )
    candidate_edges = linking.to_edges(candidate_pairs, "doc_id", "partner")
    initial_components = connected_components(
        linking.matching_pairs(candidate_edges, shingle_sets, minhash.by_full_set)
    )

    def add_component(df: DataFrame) -> DataFrame:
        joined = df.join(
            initial_components.toDF("doc_id", "component"), "doc_id", "left"
        )
        return joined.withColumn("component", coalesce("component", "doc_id"))

    unresolved_ids = checkpoint_to_shared_folder(
        prefix_filter.filter_multi_component_groups(add_component(candidates), "group")
        .select("doc_id")
        .distinct()
    )
    if unresolved_ids.isEmpty():
        return initial_components
    unresolved_sets = checkpoint_to_shared_folder(
        prefilter_by_keys(shingle_sets, unresolved_ids, ["doc_id"]).join(
            unresolved_ids, "doc_id", "left_semi"
        )
    )
    postings = add_component(
        prefix_filter.build_prefix_postings(
            _explode_shingles(unresolved_sets, minhash), minhash.min_percent
        )
    )
    label = col("component").alias("label")
    weight = ceil(col("size") / SHINGLES_PER_WEIGHT).alias("weight")
    members = prefix_filter.find_cross_component_groups(postings).select(
        "group", "doc_id", label, weight
    )
    return initial_components.union(
        linking.link_within_groups(
            checkpoint_to_shared_folder(members),
            unresolved_sets,
            minhash.by_full_set,
            chunk_weight,
        )
    )


def _find_candidate_groups(distinct_sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Find each candidate ``group``: documents with a shared band and similar signatures, or a whole oversized bucket.

    A member's ``label`` is the smallest id reachable through candidate pairs within its tile.
    """
    buckets = distinct_sketches.select(explode("bands").alias("band"), "doc_id")
    shared_bands = checkpoint_to_shared_folder(
        buckets.groupBy("band").count().filter(col("count") > 1)
    )
    salt = pmod(xxhash64("doc_id", "band"), ceil(col("count") / SIGNATURES_PER_TILE))
    tiles = (
        prefilter_by_keys(buckets, shared_bands, ["band"])
        .join(shared_bands, "band")
        .withColumns(
            {
                "tile": xxhash64("band", salt),
                "side": lit(0),
                "label": col("doc_id"),
                "anchors": lit(0),
            }
        )
    )
    signatures = distinct_sketches.select("doc_id", col("signature").alias("payload"))
    labelled = linking.link_tiles(
        tiles.join(signatures, "doc_id"), minhash.by_signature
    )
    is_oversized = col("count") > SIGNATURES_PER_TILE
    group = when(is_oversized, col("band")).otherwise(xxhash64("band", "label"))
    member_ids = when(is_oversized, array("doc_id")).when(
        col("doc_id") != col("label"), array("doc_id", "label")
    )
    return labelled.select(
        group.alias("group"), explode(member_ids).alias("doc_id"), "label"
    )


def _build_shingle_sets(
    docs: DataFrame, candidate_ids: DataFrame, minhash: MinHash
) -> DataFrame:
    """Build a ``payload`` (the signature followed by the shingles) for each distinct text of ``candidate_ids``."""

    def pack_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, "text"):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            signatures = minhash.pack(minhash.minima(shingles, offsets))
            binary_signatures = arrays.to_binary_array(
                signatures.ravel(), signatures[0].size * np.arange(len(batch) + 1)
            )
            payloads = pc.binary_join_element_wise(
                binary_signatures, arrays.to_binary_array(shingles, offsets), b""
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "payload": payloads})

    texts = (
        prefilter_by_keys(docs, candidate_ids, ["doc_id"])
        .join(candidate_ids.hint("merge"), "doc_id", "left_semi")
        .distinct()
    )
    return texts.mapInArrow(pack_payloads, "doc_id long, payload binary")


def _explode_shingles(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Explode each set into one row per shingle, in the schema that the prefix filter expects."""

    def unpack_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, "shingles"):
            data, offsets = arrays.flatten_bytes(batch["shingles"])
            sizes = np.diff(offsets) // 8
            set_metadata = batch.drop_columns("shingles").append_column(
                "size", pa.array(sizes)
            )
            shingles = pa.array(data.view(np.int64))
            yield set_metadata.take(np.arange(len(batch)).repeat(sizes)).append_column(
                "element", shingles
            )

    shingles = substr(
        "payload", lit(minhash.bits * minhash.permutations // 8 + 1)
    ).alias("shingles")
    keyed_sets = shingle_sets.select(
        "doc_id", xxhash64("payload").alias("text_key"), shingles
    )
    return keyed_sets.mapInArrow(
        unpack_shingles, "doc_id long, text_key long, size long, element long"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Among rows that share an id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    duplicate_status = checkpoint_to_shared_folder(
        find_near_duplicate_groups(docs, minhash)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    affected_ids = duplicate_status.select("doc_id")
    repeated_ids = duplicate_status.filter(col("kept")).select("doc_id")
    if duplicate_status.count() <= MAX_BROADCAST_KEYS:
        affected_ids = broadcast(affected_ids)
        repeated_ids = broadcast(repeated_ids)
    deduplicated_by_id = (
        docs.join(repeated_ids, "doc_id", "left_semi")
        .select(struct("*").alias("row"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("row.doc_id").orderBy(desc("row.text"))
            ),
        )
        .filter(col("place") == 1)
        .select("row.*")
    )
    return docs.join(affected_ids, "doc_id", "left_anti").unionByName(
        deduplicated_by_id
    )


def word_pair_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group, using word bigrams and an 80% Jaccard threshold."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return find_near_duplicate_groups(docs, MinHash(shingle_words=2, min_percent=80))
