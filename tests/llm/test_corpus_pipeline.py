from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from sheetpress.llm.mixing import POSITION_COLUMNS
from sheetpress.sources.store import TableStore
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_text,
    tokenizer_file,
    split_words,
    write_corpus,
)
from tests.support import collect_sorted_rows


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [(n, generate_text(200 + n, 300), f"source{n % 3}") for n in range(90)]
    toxic = [
        (
            100 + n,
            replace_random_words(generate_text(300 + n, 300), n, 0.02, INSULTS),
            "source0",
        )
        for n in range(30)
    ]
    low_quality = [
        (200 + n, generate_text(400 + n, 300).replace(" ", " | "), "source1")
        for n in range(30)
    ]
    duplicates = [
        (300, clean[5][1], "source2"),
        (301, replace_random_words(clean[6][1], 1, 0.005), None),
    ]
    # The toxic original is filtered out before deduplication, so its clean near-duplicate must be retained.
    near_duplicate_pair = [
        (400, generate_text(500, 900) + " grobnik snarfle", "source0"),
        (401, generate_text(500, 900), "source0"),
    ]
    labels = [
        (n, int(n < 200), int(100 <= n < 200))
        for n, _, _ in clean[:70] + toxic[:25] + low_quality[:20]
    ]
    folder = write_corpus(
        tmp_path,
        clean
        + toxic
        + low_quality
        + duplicates
        + near_duplicate_pair
        + [(500, "Too short.", None)],
        labels,
    )
    result = corpus_pipeline.run(spark, folder, str(tmp_path / "out")).collect()

    tables = [
        TableStore(spark, f"{tmp_path}/out").read(name).toArrow()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    columns = corpus_pipeline.DOCUMENT_COLUMNS
    assert [tuple(table.column_names) for table in tables] == [
        columns,
        columns,
        columns,
        columns + POSITION_COLUMNS,
    ]
    non_toxic, high_quality, deduplicated, _ = (
        sorted(table["doc_id"].to_pylist()) for table in tables
    )
    assert non_toxic == [*range(90), *range(200, 230), 300, 301, 401, 500]
    assert high_quality == [*range(90), 300, 301, 401]
    assert deduplicated == [*range(90), 401]

    mixed = tables[-1].to_pylist()
    assert sum(len(split_words(row["text"])) for row in mixed) == pytest.approx(
        1.5 * (90 * 300 + 900), abs=2
    )
    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_file("piece_bpe_32k.model"), add_bos=True, add_eos=True
    )
    assert Counter(
        (row.doc_id, row.shard, row.slot, row.offset, bytes(row.ids)) for row in result
    ) == Counter(
        (
            row["doc_id"],
            *map(row.get, POSITION_COLUMNS),
            np.array(tokenizer.encode(row["text"]), "<u4").tobytes(),
        )
        for row in mixed
    )
    texts = {doc_id: text for doc_id, text, _ in clean + near_duplicate_pair}
    assert all(row["text"] in texts[row["doc_id"]] for row in mixed)
    assert len({(row.shard, row.slot, row.offset) for row in result}) == len(result)


def test_stages_handle_edge_case_rows(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, (1, "a b c"), (2, "A b  c"), (3, "a b c d")]
    folder = write_corpus(tmp_path, rows, [(None, None, None), (9100, 1, 0)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    non_toxic, high_quality, deduplicated, mixed = (
        Counter(collect_sorted_rows(stage(spark, docs, folder), "doc_id", "text"))
        for _, stage in corpus_pipeline.STAGES[:-1]
    )
    assert non_toxic == Counter(rows)
    assert high_quality == Counter(
        row
        for row in rows
        if len(split_words(row[1])) >= 20 and not row[1].startswith("again")
    )
    dropped = [
        (2, "A b  c"),
        (9004, "ONE"),
        *[(9100, generate_text(2, 60))] * 2,
        (9101, min(generate_text(3, 40), generate_text(4, 50))),
    ]
    assert deduplicated == Counter(rows) - Counter(dropped)
    output_counts, input_counts = (
        Counter((n, word) for n, text in dataset for word in split_words(text))
        for dataset in (mixed.elements(), rows)
    )
    assert input_counts <= output_counts <= input_counts + input_counts
    assert all(
        split_words(chunk)
        and any(chunk in text for n, text in rows if n == doc_id and text)
        for doc_id, chunk in mixed
    )
    assert corpus_pipeline.encode(spark, docs, folder).count() == len(rows)


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    folder = write_corpus(tmp_path, [(1, "a"), (2, "b"), (3, "c")])
    output = str(tmp_path / "out")
    calls = []

    def make_drop_stage(doc_id):
        def stage(spark, docs, folder):
            calls.append(doc_id)
            fail_once = (
                raise_error("stopped inside the write").isNull()
                if calls == [1, 2]
                else lit(True)
            )
            return docs.filter(
                when(col("doc_id") == 3, fail_once).otherwise(col("doc_id") != doc_id)
            )

        return stage

    def run(resume):
        return collect_sorted_rows(
            corpus_pipeline.run(spark, folder, output, resume), "doc_id"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_drop_stage(1)), ("second", make_drop_stage(2))],
    )
    with pytest.raises(PySparkException, match="inside the write"):
        run(resume=False)
    assert run(resume=True) == run(resume=True) == [(3,)] and calls == [1, 2, 2]
    assert run(resume=False) == [(3,)] and calls[3:] == [1, 2]
    pq.write_table(
        documents([(4, "d")]), tmp_path / "documents.parquet" / "late.parquet"
    )
    assert run(resume=True) == [(3,), (4,)] and calls[5:] == [1, 2]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [])).collect() == []
