import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sheetpress.llm.token_files import (
    IDS_PER_BLOCK,
    HuffmanCode,
    limited_code_lengths,
    token_file_round_trip,
    write_token_files,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    tokenizer_file,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

TOKENIZER = "byte_bpe_50k.json"


@settings(deadline=None)
@given(st.lists(st.integers(1, 1000), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    lengths = limited_code_lengths(np.array([0, *counts]), max_bits)
    candidates = np.array(list(product(range(1, max_bits + 1), repeat=len(counts))))
    assert (
        lengths[0] == 0
        and lengths.max() <= max_bits
        and np.sum(0.5 ** lengths[1:]) <= 1
    )
    assert (
        lengths[1:] @ counts
        == (candidates[np.sum(0.5**candidates, axis=1) <= 1] @ counts).min()
    )


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="max_bits"):
        limited_code_lengths(np.ones(9, np.int64), 3)


def test_codewords_are_canonical():
    bits, checkpoints = HuffmanCode(np.array([3, 1, 0, 3, 2])).encode(
        np.array([1, 4, 0, 3, 4]), np.array([0, 4, 5])
    )
    assert bits.to_pylist() == [
        bytes([0b0_10_110_11, 0b1_0000000]),
        bytes([0b10_000000]),
    ]
    assert checkpoints.to_pylist() == [[0], [0]]


def test_blocks_decode_independently_with_max_length_codewords():
    code = HuffmanCode(limited_code_lengths(2 ** np.arange(40), 25))
    ids = np.random.default_rng(8).integers(0, 40, 3 * IDS_PER_BLOCK + 1)
    bits, checkpoints = (
        column[0].as_py() for column in code.encode(ids, np.array([0, len(ids)]))
    )
    assert code.width == 25 and len(checkpoints) == 4
    for block_index, offset in enumerate(checkpoints):
        block = ids[block_index * IDS_PER_BLOCK :][:IDS_PER_BLOCK]
        remaining_bytes = np.frombuffer(bits[offset // 8 :], np.uint8)
        assert (
            code.decode(
                remaining_bytes, np.array([offset % 8]), np.array([len(block)])
            ).tolist()
            == block.tolist()
        )


@pytest.mark.parametrize(
    "rows",
    [
        EDGE_CASE_ROWS + [(n - 50, generate_text(n, 900)) for n in range(150)],
        [(1, None)],
        [],
    ],
    ids=["odd", "one id", "none"],
)
def test_round_trip(spark, tmp_path, rows):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    encoded = [
        (
            n,
            np.array(
                [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
            ),
        )
        for n, text in rows
    ]
    data_dir = write_corpus(tmp_path, rows)
    actual = collect_sorted_rows(
        token_file_round_trip(spark, data_dir),
        "start",
        "doc_id",
        "n_tokens",
        "ids_crc32",
    )
    assert Counter(row[1:] for row in actual) == Counter(
        (n, len(ids), zlib.crc32(ids)) for n, ids in encoded
    )
    assert [row[1:2] for row in actual] == sort_rows(row[:1] for row in rows)
    assert [row[0] for row in actual] == list(
        accumulate((row[2] for row in actual), initial=0)
    )[:-1]


def test_files_are_sorted_by_doc_id_and_smaller_than_raw_token_ids(spark, tmp_path):
    docs = spark.createDataFrame(
        documents((n * 37 % 200, generate_text(n, 100)) for n in range(200))
    )
    write_token_files(
        docs.coalesce(2),
        str(tmp_path),
        tokenizer_file(TOKENIZER),
        end_id=50_256,
        ids_per_file=3000,
    )
    files = sorted((tmp_path / "documents").glob("*.parquet"))
    table = pa.concat_tables(map(pq.read_table, files))
    assert len(files) > 8 and table["doc_id"].to_pylist() == list(range(200))
    assert sum(map(len, table["bits"].to_pylist())) < sum(table["n_tokens"].to_pylist())
