from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lit

from sheetpress.llm import linking
from sheetpress.llm.near_duplicates import (
    MinHash,
    find_near_duplicate_groups,
    word_pair_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    replace_random_words,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows


def brute_force(rows, width):
    sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    component = {doc_id: doc_id for doc_id, _ in rows}
    for ((one, _), ours), ((other, _), theirs) in combinations(zip(rows, sets), 2):
        common = len(ours & theirs)
        if (
            None not in (one, other)
            and common
            and 100 * common >= 80 * (len(ours) + len(theirs) - common)
        ):
            low, high = sorted([component[one], component[other]])
            component = {
                doc_id: low if root == high else root
                for doc_id, root in component.items()
            }
    return sort_rows(
        (doc_id, len(shingles), component[doc_id], component[doc_id] == doc_id)
        for (doc_id, _), shingles in zip(rows, sets)
    )


def numbered_words(first, last):
    return " ".join(f"w{number}" for number in range(first, last))


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("size", [5, 500])
def test_estimate_is_unbiased_and_clears_the_cut_at_the_threshold(bits, size):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = [
        numbered_words(1000 * n, 1000 * n + length)
        for n in range(200)
        for length in (size, size * 4 // 5)
    ]
    signatures = minhash.pack(minhash.minima(*minhash.shingle_sets(pa.array(texts))))
    estimates = minhash.estimate(signatures[0::2], signatures[1::2])
    assert signatures[0].nbytes == 32 * bits
    assert (
        estimates.mean() == pytest.approx(0.8, abs=0.01)
        and estimates.min() > minhash.least_estimate
    )
    assert minhash.estimate(signatures[:-2], signatures[2:]).mean() == pytest.approx(
        0, abs=0.015
    )


def test_groups_match_brute_force_when_crowds_are_cut_into_tiles(
    spark, many_partitions
):
    base = generate_text(30, 120)
    cousin = replace_random_words(generate_text(30, 120), 0, 0.09)
    texts = [
        *(replace_random_words(base, seed, seed % 9 / 100) for seed in range(120)),
        *(replace_random_words(cousin, seed, 0.01) for seed in range(40)),
        *[base.replace(" ", "\t ")] * 30,
        # A chain whose ends have little in common, and pairs exactly at and just under the threshold.
        *(numbered_words(4 * step, 4 * step + 60) for step in range(25)),
        *(
            numbered_words(500, 506),
            numbered_words(500, 505),
            numbered_words(600, 701),
            numbered_words(600, 680),
        ),
        *(
            generate_text(seed, 50) + " " + generate_text(31, 60)
            for seed in range(40, 70)
        ),
        *(
            generate_text(3, 40),
            replace_random_words(generate_text(4, 50), 1, 0.01),
            generate_text(1, 90_000)[:-2000],
            generate_text(1, 90_000)[:300_000],
        ),
    ]
    rows = EDGE_CASE_ROWS + list(
        zip(np.random.default_rng(3).permutation(len(texts)).tolist(), texts)
    )
    found = find_near_duplicate_groups(
        spark.createDataFrame(documents(rows)),
        MinHash(shingle_words=2),
        chunk_weight=12,
    )
    assert collect_sorted_rows(found) == brute_force(rows, 2)


def test_many_texts_around_the_threshold_match_brute_force(spark, monkeypatch):
    tiled = []
    link_within_groups = linking.link_within_groups
    chance = np.random.default_rng(5)
    monkeypatch.setattr(
        linking,
        "link_within_groups",
        lambda *given: tiled.append(1) or link_within_groups(*given),
    )
    # Every text picks one of two words in each of 16 places, so no shingle is rare.
    picks = chance.integers(0, 2, (300, 16))
    rows = [
        (
            n,
            " ".join(
                f"pick{at}-{pick} a{at} b{at} c{at}" for at, pick in enumerate(picks[n])
            ),
        )
        for n in range(300)
    ]
    found = find_near_duplicate_groups(
        spark.createDataFrame(documents(rows)),
        MinHash(shingle_words=2),
        chunk_weight=40,
    )
    assert collect_sorted_rows(found) == brute_force(rows, 2) and tiled


def test_work_grows_in_proportion_for_a_template_a_chain_and_two_crowds(
    spark, monkeypatch
):
    work = {}
    matching_pairs = linking.matching_pairs
    link_tiles = linking.link_tiles
    kind = floor(col("doc_id") / 10**6).alias("kind")

    def count(costs, compare):
        for kind_no, compared, moved in costs.collect():
            work[size][compare.__name__, "compared", kind_no] += compared
            work[size][compare.__name__, "moved", kind_no] += moved

    def counted_pairs(pairs, payloads, compare):
        count(
            pairs.withColumnRenamed("node", "doc_id")
            .groupBy(kind)
            .agg(F.count("*"), 2 * F.count("*")),
            compare,
        )
        return matching_pairs(pairs, payloads, compare)

    def counted_tiles(rows, compare):
        tiles = rows.groupBy(kind, "tile").count()
        count(
            tiles.groupBy("kind").agg(F.sum(col("count") ** 2 / 2), F.sum("count")),
            compare,
        )
        return link_tiles(rows, compare)

    monkeypatch.setattr(linking, "matching_pairs", counted_pairs)
    monkeypatch.setattr(linking, "link_tiles", counted_tiles)
    for size in (1000, 4000):
        work[size], ids = (
            Counter(),
            np.random.default_rng(size).permutation(size).tolist(),
        )
        texts = [
            [
                f"{numbered_words(0, 80)} {numbered_words(100 + 20 * n, 120 + 20 * n)}"
                for n in range(size)
            ],
            [numbered_words(10**6 + 4 * n, 10**6 + 4 * n + 100) for n in range(size)],
            [
                f"{numbered_words(-200, -120)} {numbered_words(-100 + n % 2 * 50, -86 + n % 2 * 50)} own{n}"
                for n in range(size)
            ],
        ]
        rows = [
            (10**6 * number + n, text)
            for number, own in enumerate(texts)
            for n, text in zip(ids, own)
        ]
        found = find_near_duplicate_groups(
            spark.createDataFrame(documents(rows)), MinHash(shingle_words=2)
        )
        assert collect_sorted_rows(
            found.groupBy(kind).agg(count_distinct("component_id"))
        ) == [(0, size), (1, 1), (2, 2)]
    assert all(
        amount < 5.5 * work[1000][what] for what, amount in work[4000].items()
    ), work
    assert all(
        work[4000]["by_full_set", "moved", number] < 8 * 4000 for number in range(3)
    ), work


def test_a_crowd_of_near_copies_costs_comparisons_in_proportion_to_its_size(spark):
    compared = spark.sparkContext.accumulator(0)

    def all_match(_):
        return lambda left, right: compared.add(len(left)) or np.ones(len(left), bool)

    members = spark.range(20_000).select(
        col("id").alias("doc_id"), lit(7).alias("group"), lit(1).alias("weight")
    )
    payloads = members.select("doc_id", lit("same").alias("payload"))
    links = linking.link_within_groups(
        members.withColumn("label", col("doc_id")), payloads, all_match, 200
    )
    assert 19_999 <= links.count() < 21_000 and compared.value < 21_000


def test_empty_table(spark, tmp_path):
    assert word_pair_duplicates(spark, write_corpus(tmp_path, [])).collect() == []
