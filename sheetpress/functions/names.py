"""Name normalisation and blocking signatures for fuzzy matching."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    call_function,
    concat,
    flatten,
    floor,
    lit,
    log2,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
)

from sheetpress.functions.expressions import constant, let

CONFIDENT_MATCH_SCORE = 95

# A score of 95 allows at most 11 unmatched characters per 200 in the two normalised names combined.
_UNMATCHED, _PER = 11, 200

# Characters of normalised names, by descending frequency in Spanish. Others are mapped to these by code point.
ALPHABET = "a eorinlsctdumpbgvfzhjqyxk0123456789w_"

# Names with a similar edit budget (allowed unmatched characters) share one family of signatures.
EDIT_TIERS = (1, 2, 3, 4, 5, 7, 9, 14, 19)
# Above the last tier, a confident match still has so few matching blocks that one is at least this long.
SHARED_NGRAM_LENGTH = 9
# Values over a thousand characters are pasted text rather than names, and would produce too many n-grams.
MAX_NGRAM_EDITS = 120


def normalize_name(name: Column) -> Column:
    """Normalise a name to sorted lower-case tokens. Latin-1 accented letters are dropped rather than ASCII-folded."""
    cleaned = regexp_replace(
        regexp_replace(name, r"[\x80-\xff]", ""), r"[^\p{L}\p{N}_]", " "
    )
    return array_join(sort_array(array_remove(split(lower(cleaned), " "), "")), " ")


def covering_alphabets(edits: int) -> list[str]:
    """Return subsets of ``ALPHABET`` such that any set of ``edits`` characters is disjoint from at least one.

    The alphabet is partitioned round-robin, so some partition gets fewer than ``num_bits`` of those characters.
    Each character in it has a label of ``num_bits`` bits, and fewer than ``num_bits`` labels always have even parity
    under some non-zero mask (Pagh, "Locality-sensitive Hashing without False Negatives", 2016). The most frequent
    characters get the one-hot labels, so every subset contains at least one of them.
    """
    num_partitions = math.ceil((edits + 1) / 5)
    num_bits = math.ceil((edits + 1) / num_partitions)
    masks = range(1, 2**num_bits)
    labels = [1 << bit for bit in range(num_bits)] + [
        mask for mask in reversed(masks) if mask.bit_count() > 1
    ]
    return [
        "".join(
            character
            for i, character in enumerate(ALPHABET[partition::num_partitions])
            if (labels[i % len(labels)] & mask).bit_count() % 2
        )
        for partition in range(num_partitions)
        for mask in masks
    ]


def blocking_signatures(name: Column) -> Column:
    """Compute the blocking hashes of a normalised name.

    Two distinct names that score at least ``CONFIDENT_MATCH_SCORE`` always share a hash.

    Each signature hashes the name with a subset of the alphabet removed. Two names become equal once the
    characters they differ in are removed. The remaining characters span the whole name, so a common first word
    does not cause bucket skew. Names so long that their differences can cover the whole alphabet hash their
    n-grams of ``SHARED_NGRAM_LENGTH`` characters instead, and the longest hash only a length bucket.
    """
    length = F.length(name).cast("long")
    min_budget, max_budget = (
        floor(length * 2 * _UNMATCHED / (_PER + delta))
        for delta in (_UNMATCHED, -_UNMATCHED)
    )
    tiers = constant(
        [
            {
                "above": lower_bound,
                "edits": edits,
                "struck_out": _excluded_alphabets(edits),
            }
            for lower_bound, edits in zip((0, *EDIT_TIERS), EDIT_TIERS)
        ],
        "array<struct<above: int, edits: int, struck_out: array<string>>>",
    )
    matching_tiers = F.filter(
        tiers, lambda tier: (max_budget > tier["above"]) & (min_budget <= tier["edits"])
    )

    def hash_projections(ascii_name: Column) -> Column:
        return transform(
            flatten(matching_tiers["struck_out"]),
            lambda excluded: xxhash64(
                excluded, call_function("translate", ascii_name, excluded, lit(""))
            ),
        )

    def map_to_alphabet(character: Column) -> Column:
        replacement = substring(
            lit(ALPHABET), F.ascii(character) % len(ALPHABET) + 1, 1
        )
        return when(F.ascii(character) < 128, character).otherwise(replacement)

    mapped_name = array_join(
        transform(regexp_extract_all(name, lit("."), 0), map_to_alphabet), ""
    )
    projection_hashes = let(
        when(octet_length(name) == length, name).otherwise(mapped_name),
        hash_projections,
    )
    ngrams = regexp_extract_all(name, lit(f"(?=(.{{{SHARED_NGRAM_LENGTH}}}))."), 1)
    ngram_hashes = array_distinct(transform(ngrams, lambda ngram: xxhash64(ngram)))
    length_hashes = array_distinct(
        array(*(xxhash64(floor(log2(edits))) for edits in (min_budget, max_budget)))
    )
    return concat(
        projection_hashes,
        when(
            (max_budget > EDIT_TIERS[-1]) & (min_budget <= MAX_NGRAM_EDITS),
            ngram_hashes,
        ).otherwise(array()),
        when(max_budget > MAX_NGRAM_EDITS, length_hashes).otherwise(array()),
    )


def _excluded_alphabets(edits: int) -> list[str]:
    return sorted(
        {
            "".join(sorted(set(ALPHABET) - set(subset)))
            for subset in covering_alphabets(edits)
        }
    )
