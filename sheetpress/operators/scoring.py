"""Name similarity scoring in tiles of bounded size.

Spark splits each bucket of names into tiles and distributes them across the cluster. Each task prunes most pairs
with a cheap upper bound and emits only the requested matches, never the full cross product. Scoring runs in
Python because Spark has no Ratcliff-Obershelp ratio, and edit distance ranks names differently.
"""

from bisect import insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from sheetpress.workspace import checkpoint_to_shared_folder, task_count

TILE_SIZE = 4000
_SIDES = ("typed", "candidate")


def build_tiles(members: DataFrame, tile_size: int = TILE_SIZE) -> DataFrame:
    """Split each ``bucket`` into tiles: sorted ``typed`` and ``candidate`` arrays of up to about ``tile_size`` items.

    Each member has a ``typed`` struct, a ``candidate`` struct or both, each with a ``form``. Every pair
    in a bucket falls in exactly one tile.
    """
    bucket_counts = members.groupBy("bucket").agg(
        count("*").alias("members"),
        *(ceil(count(side) / tile_size).alias(f"{side}_blocks") for side in _SIDES),
    )
    # The checkpoint gives this side of the join its own shuffle, which Spark needs to split a skewed bucket.
    matchable_buckets = checkpoint_to_shared_folder(
        bucket_counts.filter(
            (col("members") > 1) & (least("typed_blocks", "candidate_blocks") > 0)
        )
    )
    assignments = members.join(matchable_buckets, "bucket").withColumn(
        "side", explode(lit(list(_SIDES)))
    )
    assignments = assignments.withColumns(
        {side: when(col("side") == side, col(side)) for side in _SIDES}
    )
    assignments = assignments.dropna(how="all", subset=_SIDES)
    for side in _SIDES:
        assignments = assignments.withColumn(f"{side}_block", explode(_blocks(side)))
    tile_key = ["bucket", "typed_block", "candidate_block"]
    grouped = assignments.repartition(
        task_count(members.sparkSession), *tile_key
    ).groupBy(*tile_key)
    tiles = grouped.agg(
        *(sort_array(collect_list(side)).alias(side) for side in _SIDES)
    )
    return tiles.filter((F.size("typed") > 0) & (F.size("candidate") > 0)).select(
        *_SIDES
    )


def score_tiles(
    tiled: DataFrame, floor: int = 0, limit: int | None = None
) -> DataFrame:
    """Return the ``typed`` and ``candidate`` pairs in each tile whose ``score`` is at least ``floor``.

    If ``limit`` is set, keep only that many top matches per typed item; ties go to the earlier candidate.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            typed, candidates = (batch[side].flatten() for side in _SIDES)
            typed_forms, candidate_forms = (
                items.field("form").to_pylist() for items in (typed, candidates)
            )
            matches, typed_offset, candidate_offset = [], 0, 0
            for typed_count, candidate_count in zip(
                *(batch[side].value_lengths().to_pylist() for side in _SIDES)
            ):
                bitset = CandidateBitset(
                    candidate_forms[
                        candidate_offset : candidate_offset + candidate_count
                    ],
                    floor,
                    limit or candidate_count,
                )
                for typed_index in range(typed_offset, typed_offset + typed_count):
                    matches += [
                        (typed_index, candidate_offset + index, score)
                        for index, score in bitset.best(typed_forms[typed_index])
                    ]
                typed_offset, candidate_offset = (
                    typed_offset + typed_count,
                    candidate_offset + candidate_count,
                )
            typed_indices, candidate_indices, scores = (
                np.array(matches, np.int32).reshape(-1, 3).T
            )
            yield pa.record_batch(
                {
                    "typed": typed.take(typed_indices),
                    "candidate": candidates.take(candidate_indices),
                    "score": scores,
                }
            )

    schema_fields = (
        f"{side} {tiled.schema[side].dataType.elementType.simpleString()}"
        for side in _SIDES
    )
    return tiled.mapInArrow(score_batches, f"{', '.join(schema_fields)}, score int")


def name_score(typed: str, candidate: str) -> int:
    """Return the Ratcliff-Obershelp similarity (0-100): match the longest common substring, then recurse on both sides."""
    if typed == candidate:
        return 100
    matched_chars, pending = 0, [(typed, candidate)]
    while pending:
        left, right = pending.pop()
        start = length = index = 0
        while right and index + length < len(left):
            if left[index : index + length + 1] in right:
                start, length = index, length + 1
            else:
                index += 1
        if length:
            before, _, after = right.partition(left[start : start + length])
            matched_chars += length
            pending += [(left[:start], before), (left[start + length :], after)]
    return round(100 * (2 * matched_chars / (len(typed) + len(candidate))))


class CandidateBitset:
    """A tile's candidate forms, packed into one large integer with one bit per character.

    The longest common subsequence (LCS) gives an upper bound on the score. The bit-parallel algorithm of Hyyrö (2004)
    computes the LCS length for all candidates in a single pass over the typed form.
    """

    def __init__(self, forms: list[str], floor: int, limit: int):
        self._forms = forms
        self._floor = floor
        self._limit = limit
        self._lengths = np.array([len(form) for form in forms])
        # Byte-align each form, with at least one padding bit to absorb a carry.
        byte_sizes = self._lengths // 8 + 1
        self._starts = np.cumsum(byte_sizes) - byte_sizes
        padded = "".join(
            form.ljust(8 * size, "\0") for form, size in zip(forms, byte_sizes)
        )
        self._codes = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
        self._inside = _pack_bits(self._codes != 0)
        self._places: dict[str, int] = {}
        self._answers: dict[str, list[tuple[int, int]]] = {}

    def best(self, typed: str) -> list[tuple[int, int]]:
        """Return (index, score) for the top candidates, in descending score order."""
        if typed not in self._answers:
            upper_bounds, ranked = self._ceilings(typed), []
            for index in map(int, np.argsort(-upper_bounds, kind="stable")):
                if upper_bounds[index] < self._floor or (
                    len(ranked) == self._limit
                    and (-upper_bounds[index], index) > ranked[-1]
                ):
                    break
                insort(ranked, (-name_score(typed, self._forms[index]), index))
                del ranked[self._limit :]
            self._answers[typed] = [
                (index, -neg_score)
                for neg_score, index in ranked
                if -neg_score >= self._floor
            ]
        return self._answers[typed]

    def _ceilings(self, typed: str) -> np.ndarray:
        unmatched = self._inside
        for character in typed:
            if character not in self._places:
                self._places[character] = _pack_bits(self._codes == ord(character))
            match_mask = unmatched & self._places[character]
            unmatched = (
                (unmatched + match_mask) | (unmatched ^ match_mask)
            ) & self._inside
        matched = np.frombuffer(
            (unmatched ^ self._inside).to_bytes(len(self._codes) // 8, "little"),
            np.uint8,
        )
        lcs_lengths = np.add.reduceat(
            np.bitwise_count(matched), self._starts, dtype=np.int64
        )
        total_lengths = self._lengths + len(typed)
        return np.where(
            total_lengths == 0,
            100,
            np.rint(100 * (2 * lcs_lengths / np.maximum(total_lengths, 1))),
        ).astype(np.int8)


def _pack_bits(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little").tobytes(), "little")


def _blocks(side: str) -> Column:
    """Return an item's block ids: it is hashed to one block on its own side and replicated to all blocks on the other."""
    num_blocks = col(f"{side}_blocks")
    hashed_block = array(pmod(xxhash64(side), num_blocks))
    return when(col(side).isNotNull(), hashed_block).otherwise(
        sequence(lit(0), num_blocks - 1)
    )
