import gc
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sheetpress.llm.pieces import (
    PrefixTableEncoder,
    decode_pieces,
    encode_pieces,
    piece_round_trip,
)
from tests.llm.corpus import EDGE_CASE_ROWS, tokenizer_file, write_corpus
from tests.support import sort_rows, collect_sorted_rows

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def encoder():
    return PrefixTableEncoder(Path(tokenizer_file(MODEL)).read_bytes())


def assert_matches_reference_encoder(encoder, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.string())).to_pylist()
    ]
    assert actual == [
        encoder.processor.encode(text, add_bos=True, add_eos=True) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text(" ▁\n=-*ae.", max_size=80), min_size=1, max_size=5))
def test_arbitrary_text_matches_reference_encoder(encoder, texts):
    assert_matches_reference_encoder(encoder, texts)


def test_concatenated_pieces_and_tied_merges_match_reference_encoder(encoder):
    pieces = list(encoder.ranks)
    rng = random.Random(5)
    runs = [character * length + "x" for character in " =a." for length in range(70)]
    assert_matches_reference_encoder(
        encoder, runs + ["".join(rng.choices(pieces, k=6)) for _ in range(4000)]
    )


def test_cache_eviction_does_not_change_token_ids(encoder, monkeypatch):
    monkeypatch.setattr(encoder.memory, "max_bytes", 200)
    for start in range(5):
        assert_matches_reference_encoder(
            encoder, [" ".join(f"word{i}" for i in range(10 * start, 10 * start + 40))]
        )


def test_round_trip_of_edge_case_rows(spark, tmp_path, encoder):
    expected = []
    for doc_id, text in EDGE_CASE_ROWS:
        ids = encoder.processor.encode(text or "", add_bos=True, add_eos=True)
        digests = (
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(encoder.processor.decode(ids).encode()).hexdigest(),
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(
        piece_round_trip(spark, write_corpus(tmp_path, EDGE_CASE_ROWS))
    ) == sort_rows(expected)


def test_decodes_stored_ids_and_treats_null_as_empty(spark, encoder):
    encoded = encoder.encode(pa.array([" Olá 🙂"]))[0].as_py()
    df = spark.createDataFrame(
        [(1, None, "clash"), (2, encoded, "clash")],
        "doc_id long, ids binary, decoded string",
    )
    assert collect_sorted_rows(decode_pieces(df, tokenizer_file(MODEL))) == [
        (1, ""),
        (2, " Olá 🙂"),
    ]


def test_workers_release_encoder_after_task(spark):
    def count_encoders(batches):
        list(batches)
        gc.collect()
        yield pa.record_batch(
            {
                "held": [
                    sum(
                        type(obj).__name__ == "PrefixTableEncoder"
                        for obj in gc.get_objects()
                    )
                ]
            }
        )

    df = spark.range(0, 32, numPartitions=16)
    assert (
        len(
            encode_pieces(
                df.selectExpr("id AS doc_id", "'a b' AS text"), tokenizer_file(MODEL)
            ).collect()
        )
        == 32
    )
    assert {
        row.held for row in df.mapInArrow(count_encoders, "held long").collect()
    } == {0}


def test_empty_table(spark, tmp_path):
    assert piece_round_trip(spark, write_corpus(tmp_path, [])).collect() == []
