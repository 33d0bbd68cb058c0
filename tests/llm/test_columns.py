import pytest

from sheetpress.llm.near_duplicates import MinHash, sketch_documents
from sheetpress.llm.pieces import decode_pieces, encode_pieces
from sheetpress.llm.token_counts import attribute_tokens, sentence_sections
from tests.llm.corpus import tokenizer_file


def encode(rows, keep):
    return encode_pieces(
        rows, tokenizer_file("piece_bpe_32k.model"), keep, round_trip=True
    )


def decode(rows, keep):
    return decode_pieces(
        encode(rows, keep), tokenizer_file("piece_bpe_32k.model"), keep
    )


def count(rows, keep):
    return attribute_tokens(
        rows,
        tokenizer_file("byte_bpe_50k.json"),
        keep=keep,
        find_sections=sentence_sections,
    )


def sketch(rows, keep):
    return sketch_documents(rows, MinHash(), keep)


@pytest.mark.parametrize("operator", [encode, decode, count, sketch])
def test_output_overwrites_conflicting_passthrough_columns(spark, operator):
    once = operator(
        spark.createDataFrame(
            [(1, "Two sentences. Here they are.")], ["doc_id", "text"]
        ),
        ["text"],
    )
    twice = operator(once, ["text", *once.columns])
    assert twice.columns == once.columns and twice.collect() == once.collect()
