from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, xxhash64

from sheetpress.llm import mixing
from sheetpress.operators import skew
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted_rows


@pytest.mark.parametrize(
    ("weights", "caps", "targets"),
    [
        ([3.0, 1.0, 2.0], [20, 200, 80], [20, 50, 80]),
        ([3.0, 1.0, 2.0], [1, 0, 2], [1, 0, 2]),
        ([0.0, 0.25, 0.0], [500, 100, 0], [0, 100, 0]),
        ([0.0, 0.0, 0.0], [20, 200, 80], [0, 0, 0]),
    ],
)
def test_redistributes_excess_until_targets_are_within_caps(
    spark, weights, caps, targets
):
    sources = spark.createDataFrame(
        pa.table({"source": range(3), "weight": weights, "cap": caps})
    )
    assert collect_sorted_rows(
        mixing.allocate_capped_targets(sources, 150), "source", "target"
    ) == list(enumerate(targets))


def test_sampled_shard_counts_vary_and_sum_to_quotas():
    quotas = np.array([700, 0, 3, 334])
    offsets, counts = np.array(
        [mixing.sample_shard_counts(quotas, 50, shard, seed=4) for shard in range(21)]
    ).swapaxes(0, 1)
    assert counts.sum(axis=1).tolist() == [50] * 20 + [37]
    assert counts.sum(axis=0).tolist() == quotas.tolist() and counts.min() == 0
    assert (offsets == counts.cumsum(axis=0) - counts).all() and len(
        set(counts[:20, 0])
    ) > 4


def test_large_source_among_small_sources_has_same_share_in_first_and_last_shard():
    quotas = np.array([600] + [1] * 1000)
    for shard in (0, 15):
        sampled_counts = [
            mixing.sample_shard_counts(quotas, 100, shard, seed)[1][0]
            for seed in range(100)
        ]
        assert np.mean(sampled_counts) == pytest.approx(600 / 16, rel=0.06)


def test_permute_index_is_bijective_and_depends_on_key(spark):
    rows = [
        (size, key, index)
        for size in (1, 2, 7, 100)
        for key in (1, 2)
        for index in range(size)
    ]
    permuted_col = mixing.permute_index(col("index"), col("size"), col("key"))
    indexes = spark.createDataFrame(rows, "size long, key long, index long")
    permutations = defaultdict(list)
    for size, key, _, permuted_index in collect_sorted_rows(
        indexes.select("*", permuted_col)
    ):
        permutations[size, key].append(permuted_index)
    assert all(
        sorted(permutation) == list(range(size))
        for (size, _), permutation in permutations.items()
    )
    assert list(range(100)) != permutations[100, 1] != permutations[100, 2]


def test_sources_meet_targets_regardless_of_row_order(spark, tmp_path):
    rows = [
        (n, generate_text(n, 200 + 9 * n), ["B", "a", "é", None][n % 4])
        for n in range(200)
    ]
    rows += [(*row, "web") for row in EDGE_CASE_ROWS] + [(300, None, "blank")]
    columns = ["source", "doc_id", "size", "source_size", "target", "taken"]
    actual = collect_sorted_rows(
        mixing.source_mix(spark, write_corpus(tmp_path / "one", rows)), *columns
    )
    assert actual == collect_sorted_rows(
        mixing.source_mix(spark, write_corpus(tmp_path / "other", rows[::-1])), *columns
    )
    assert Counter(row[:3] for row in actual) == Counter(
        (source, n, len(split_words(text))) for n, text, source in rows
    )
    assert all(0 <= taken <= 2 * size for _, _, size, _, _, taken in actual)

    sizes = {"B": 54_100, "a": 54_550, "blank": 0, "é": 55_000, None: 55_450}
    sizes["web"] = sum(len(split_words(text)) for _, text in EDGE_CASE_ROWS)
    # In code point order the weights are B 3, a 1, blank 2, web 3, é 1 and null 2; B and blank are capped.
    unit_target = (1.5 * sum(sizes.values()) - 2 * sizes["B"]) / 7
    targets = {
        "B": 2 * sizes["B"],
        "a": unit_target,
        "blank": 0,
        "web": 3 * unit_target,
        "é": unit_target,
        None: 2 * unit_target,
    }
    for source, target in targets.items():
        source_rows = [row for row in actual if row[0] == source]
        assert all(
            row[3:5] == pytest.approx((sizes[source], target)) for row in source_rows
        )
        assert sum(row[5] for row in source_rows) == round(target)


def test_mixed_blocks_and_documents_contain_planned_words(spark, many_partitions):
    rows = [
        (n, "\n".join(f"d{n}w{k}" for k in range(5 + 3 * n)), "abb"[n % 3])
        for n in range(30)
    ]
    rows += [
        (None, "lone words", None),
        (40, "twin row", "a"),
        (40, "twin row", "a"),
        (41, None, "b"),
    ]
    docs = spark.createDataFrame(documents(rows))
    mixture = mixing.mix_sources(
        docs, replace(mixing.DEFAULT_MIX_CONFIG, block_words=16, blocks_per_shard=20)
    )
    blocks = collect_sorted_rows(
        mixing.build_mixed_blocks(docs, mixture),
        "shard",
        "slot",
        "source",
        "words",
        "doc_ids",
    )
    assert [block[:2] for block in blocks] == [
        divmod(i, 20) for i in range(len(blocks))
    ]
    assert sum(len(block[3]) != 16 for block in blocks) <= 6 and {
        block[2] for block in blocks[:20]
    } >= {"a", "b"}

    word_counts = Counter(word for block in blocks for word in block[3])
    assert word_counts.total() == pytest.approx(
        1.5 * sum(len(split_words(row[1])) for row in rows), abs=1
    )
    assert (word_counts["lone"], word_counts["twin"], word_counts["d0w0"]) == (2, 4, 2)
    mixed_df = mixing.build_mixed_documents(docs, mixture)
    fragments = collect_sorted_rows(
        mixed_df, *mixing.POSITION_COLUMNS, "doc_id", "text"
    )
    text_by_id = {doc_id: text for doc_id, text, _ in rows}
    assert mixed_df.columns == [*docs.columns, "offset"] and all(
        text in text_by_id[doc_id] for *_, doc_id, text in fragments
    )
    assert [word for *_, text in fragments for word in split_words(text)] == [
        word for block in blocks for word in block[3]
    ]
    assert set(word_counts) == {
        word for _, text, _ in rows for word in split_words(text)
    }


def test_sampled_word_counts_match_word_by_word_reference(spark):
    rows = [(n, generate_text(n, 1 + 7 * n % 50), "abb"[n % 3]) for n in range(60)]
    docs = spark.createDataFrame(documents(rows))
    mixture = mixing.mix_sources(
        docs,
        mixing.MixConfig({"a": 2, "b": 1}, volume=0.9, max_passes=2, block_words=16),
    )
    shuffled = collect_sorted_rows(
        docs.select(
            xxhash64("doc_id", "source", lit(False), "text"), "doc_id", "text", "source"
        )
    )
    total_words = sum(len(split_words(text)) for _, text, _ in rows)
    expected = Counter()
    for source_index, (source, share) in enumerate([("a", 2 / 3), ("b", 1 / 3)]):
        word_doc_ids = [
            doc_id
            for _, doc_id, text, doc_source in shuffled
            if doc_source == source
            for _ in split_words(text)
        ]
        n_full_blocks, sampled_doc_ids = len(word_doc_ids) // 16, []
        for pass_no in (0, 1):
            key = xxhash64(
                lit(0), lit(source_index).cast("long"), lit(pass_no).cast("long")
            )
            block_order = collect_sorted_rows(
                spark.range(n_full_blocks).select(
                    "id", mixing.permute_index(col("id"), lit(n_full_blocks), key)
                )
            )
            sampled_doc_ids += [
                doc_id
                for _, block in [*block_order, (n_full_blocks, n_full_blocks)]
                for doc_id in word_doc_ids[16 * block : 16 * block + 16]
            ]
        expected.update(sampled_doc_ids[: round(0.9 * total_words * share)])
    assert (
        dict(collect_sorted_rows(mixture.spans.groupBy("doc_id").sum("n_words")))
        == expected
    )


def test_thousands_of_sources_meet_targets_without_collect_or_broadcast(
    spark, monkeypatch
):
    rows = [
        (n, "word " * (1 + n % 23), f"host{n}" if n % 3 else None) for n in range(4500)
    ]
    docs = spark.createDataFrame(documents(rows))
    collect_results = []
    config = replace(mixing.DEFAULT_MIX_CONFIG, block_words=8, blocks_per_shard=1000)
    original_collect = type(docs).collect
    with monkeypatch.context() as patch:
        patch.setattr(skew, "MAX_LOOKUP_BYTES", 0)
        patch.setattr(mixing, "LOTS_PER_ROW", 100)
        patch.setattr(
            type(docs),
            "collect",
            lambda df: collect_results.append(original_collect(df))
            or collect_results[-1],
        )
        mixture = mixing.mix_sources(docs, config)
    assert max(map(len, collect_results)) == mixing.NUM_STRATA

    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    source_names = sorted(sizes, key=lambda name: (name is None, name))
    weights = np.resize([3.0, 1.0, 2.0], len(source_names))
    caps = np.array([2 * sizes[name] for name in source_names])
    targets = 1.5 * sizes.total() * weights / weights.sum()
    while (targets > caps).any():
        is_capped = targets >= caps
        targets = np.where(
            is_capped,
            caps,
            (1.5 * sizes.total() - caps[is_capped].sum())
            * weights
            / weights[~is_capped].sum(),
        )

    words_per_source = Counter()
    read_counts = Counter()
    source_by_slot = {}
    passes_by_source = defaultdict(list)
    spans = collect_sorted_rows(
        mixture.spans,
        "shard",
        "pass_no",
        "slot",
        "source",
        "doc_id",
        "first_word",
        "n_words",
    )
    for shard, pass_no, slot, source, doc_id, first_word, n_words in spans:
        words_per_source[source] += n_words
        read_counts.update(
            (pass_no, doc_id, word_index)
            for word_index in range(first_word, first_word + n_words)
        )
        passes_by_source[source].append(pass_no)
        assert source_by_slot.setdefault((shard, slot), source) == source
    assert [words_per_source[name] for name in source_names] == np.rint(
        targets
    ).tolist() and set(read_counts.values()) == {1}
    assert sorted(source_by_slot) == [
        divmod(i, 1000) for i in range(len(source_by_slot))
    ]
    assert all(
        passes == sorted(passes) and passes[-1] <= 1
        for passes in passes_by_source.values()
    )
    largest_source_counts = Counter(
        shard for (shard, _), source in source_by_slot.items() if source is None
    )
    expected = 1000 * largest_source_counts.total() / len(source_by_slot)
    assert all(
        largest_source_counts[shard] == pytest.approx(expected, rel=0.3)
        for shard in range(len(source_by_slot) // 1000)
    )


def test_source_without_weight_is_excluded(spark):
    docs = spark.createDataFrame(
        documents([(1, "a b c", "kept"), (2, "d e f", "other")])
    )
    spans = mixing.mix_sources(docs, mixing.MixConfig({"kept": 1.0})).spans
    assert collect_sorted_rows(spans, "doc_id", "first_word", "n_words") == [(1, 0, 3)]


def test_empty_table(spark, tmp_path):
    assert mixing.source_mix(spark, write_corpus(tmp_path, [])).collect() == []
