"""Count tokens per document and attribute them to fields or sections.

Tokenizing each section separately gives the wrong total, because tokens can cross section boundaries. Instead, each
document is encoded once and the tokens' character spans are joined with the section spans. Tokens are sorted by
position, so this interval join runs as a binary search within the task and needs no shuffle.
"""

import json
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, length, lit, struct
from tokenizers import Tokenizer

from sheetpress.llm import text_arrays as arrays
from sheetpress.llm.columns import resolve_output_columns

# Character offsets are zero-based, and ``end`` is exclusive.
SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
COUNTED_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>"

# Each rule maps a token's span to the anchor character that determines its section.
ATTRIBUTION_RULES = {
    "first": lambda start, end: start,
    "middle": lambda start, end: (start + end) // 2,
    "last": lambda start, end: end - 1,
}


class ByteLevelEncoder:
    """Byte-level BPE encoder that caches ids per word and produces the same ids as tokenizing the full text.

    The pre-tokenizer regex always splits before a space followed by a visible character, around a newline followed
    by one, and between a letter and a period or comma. Pre-splitting at these positions therefore preserves the ids.
    Tokenizers without this guarantee are rejected.
    """

    # Bytes that may start a whitespace character: ASCII controls, space, and UTF-8 lead bytes of other Unicode spaces.
    MAYBE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
    BYTES_PER_CALL = 1024

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(config[step] for step in ("normalizer", "truncation", "padding"))
            or any(
                set(token["content"]) & set(" \n.,")
                or token["lstrip"]
                or token["rstrip"]
                for token in added_tokens
            )
        ):
            raise ValueError("Only plain byte-level tokenizers are supported.")
        self.token_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int32)
        self.token_bytes[list(config["model"]["vocab"].values())] = list(
            map(len, config["model"]["vocab"])
        )
        self.is_visible = ~self.MAYBE_SPACE
        for token in added_tokens:
            self.token_bytes[token["id"]] = len(token["content"].encode())
            # Added tokens are extracted before pre-tokenization, so the regex sees the text as ending before one.
            self.is_visible[token["content"].encode()[0]] = False
        self.id_type = np.dtype("<u2" if len(self.token_bytes) <= 2**16 else "<u4")
        self.memory = arrays.CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids packed as ``id_type``, treating nulls as empty."""
        data, offsets = arrays.flatten_bytes(texts)
        is_last_byte = np.zeros(len(data) + 1, bool)
        is_last_byte[offsets - 1] = True
        separators = np.flatnonzero(
            ((data == ord(" ")) | (data == ord("\n"))) & ~is_last_byte[:-1]
        )
        separators = separators[self.is_visible.take(data[1:].take(separators))]
        punctuation = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        punctuation = punctuation[
            (data[punctuation - 1] >= ord("a")) & (data[punctuation - 1] <= ord("z"))
        ]
        return self.memory.encode(
            data,
            offsets,
            np.concatenate(
                [separators, separators[data[separators] == ord("\n")] + 1, punctuation]
            ),
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words, concatenating those the tokenizer is guaranteed to split again to reduce tokenizer calls."""
        data, offsets = arrays.flatten_bytes(words)
        starts = offsets[:-1]
        can_concat = (data[starts] == ord(" ")) & (np.diff(offsets) > 1)
        can_concat &= self.is_visible.take(data.take(starts + 1, mode="clip"))
        is_chunk_start = ~can_concat | (
            np.diff(starts // self.BYTES_PER_CALL, prepend=-1) > 0
        )
        ids = []
        for chunk in (
            arrays.to_binary_array(data, np.append(starts[is_chunk_start], len(data)))
            .cast(pa.string())
            .to_pylist()
        ):
            ids += self.tokenizer.encode_batch_fast([chunk], add_special_tokens=False)[
                0
            ].ids
        ids = np.array(ids, self.id_type)
        return arrays.to_binary_array(
            ids,
            np.searchsorted(arrays.counts_to_offsets(self.token_bytes[ids]), offsets),
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> ByteLevelEncoder:
    """Return this Python worker's cached encoder, so that its tasks share the loaded tokenizer and word cache."""
    return ByteLevelEncoder(definition)


def concat_fields_with_sections(
    fields: Mapping[str, Column], separator: str
) -> tuple[Column, Column]:
    """Return the concatenated ``text`` column and a ``sections`` column with one span per field; nulls are empty."""
    values = [coalesce(value, lit("")) for value in fields.values()]
    start, sections = lit(0).cast("long"), []
    for name, value in zip(fields, values):
        end = start + length(value)
        sections.append(
            struct(lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *values).alias("text"), array(*sections).alias(
        "sections"
    )


def sentence_sections(texts: pa.Array) -> pa.ListArray:
    """Return sentence spans covering each text, split after a newline or a space following ``.``, ``!`` or ``?``."""
    data, text_offsets = arrays.flatten_bytes(texts)
    is_boundary = np.append(True, data == ord("\n"))
    prev_bytes = data[:-1]
    is_boundary[2:] |= (
        (prev_bytes == ord(".")) | (prev_bytes == ord("!")) | (prev_bytes == ord("?"))
    ) & (data[1:] == ord(" "))
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    list_offsets = np.searchsorted(boundaries, text_offsets)
    boundaries -= np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), boundaries)
    text_start = np.repeat(boundaries[list_offsets[:-1]], np.diff(list_offsets))
    fields = [
        pa.repeat("sentence", len(text_start)),
        boundaries[:-1] - text_start,
        boundaries[1:] - text_start,
    ]
    sections = pa.StructArray.from_arrays(fields, ["name", "start", "end"])
    return pa.ListArray.from_arrays(list_offsets.astype(np.int32), sections)


def attribute_tokens(
    docs_df: DataFrame,
    tokenizer_file: str,
    rule: str = "middle",
    keep: Sequence[str] = ("doc_id",),
    find_sections: Callable[[pa.Array], pa.ListArray] | None = None,
) -> DataFrame:
    """Return the ``keep`` columns, ``n_tokens`` for the full ``text``, and ``sections`` with their token counts.

    A token is attributed to every section containing its ``first``, ``middle`` or ``last`` character, depending on
    ``rule``; ``middle`` uses the later character on a tie. Counts therefore sum to the total when the sections cover
    the text without overlap. Gaps and nesting are allowed. ``n_crossing`` counts tokens that cross a section boundary.

    Sections are read from the ``sections`` column or computed from the texts by ``find_sections``, which runs in the
    same task and needs no additional Python worker.

    Null texts and null section lists are treated as empty. Spans are clipped to the text, and reversed spans or spans
    with a null bound have no tokens. Rows are counted independently, including duplicates and rows with a null id.
    Empty input produces empty output. Other columns are ignored, and computed columns replace ``keep`` columns of the
    same name. ``tokenizer_file`` is read only on the driver.
    """
    keep, schema = resolve_output_columns(
        docs_df, keep, f"n_tokens long, sections {COUNTED_SECTIONS_TYPE}"
    )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    get_anchor = ATTRIBUTION_RULES[rule]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, "text", 2**21):
            encoder = worker_encoder(definition)
            packed_ids, id_offsets = arrays.flatten_bytes(encoder.encode(batch["text"]))
            data, text_offsets = arrays.flatten_bytes(batch["text"])
            # Offsets are batch-relative. A token containing part of a multibyte character spans that whole character.
            char_offsets = np.cumulative_sum(
                data & 0xC0 != 0x80, dtype=np.uint32, include_initial=True
            )
            token_offsets = arrays.counts_to_offsets(
                encoder.token_bytes.take(packed_ids.view(encoder.id_type))
            )
            token_starts = char_offsets[1:].take(token_offsets[:-1]) - 1
            token_ends = char_offsets.take(token_offsets[1:])

            sections = (
                find_sections(batch["text"]) if find_sections else batch["sections"]
            )
            n_sections = pc.list_value_length(sections).fill_null(0).to_numpy()
            names, starts, ends = sections.flatten().flatten()
            text_start = np.repeat(char_offsets[text_offsets[:-1]], n_sections)
            text_length = np.repeat(np.diff(char_offsets[text_offsets]), n_sections)
            low = np.clip(starts.fill_null(2**62).to_numpy(), 0, text_length)
            high = np.clip(ends.fill_null(0).to_numpy(), low, text_length)
            low, high = (text_start + bound.astype(np.uint32) for bound in (low, high))

            anchors = get_anchor(token_starts, token_ends)
            n_attributed = np.searchsorted(anchors, high) - np.searchsorted(
                anchors, low
            )
            n_overlapping = np.searchsorted(token_starts, high) - np.searchsorted(
                token_ends, low, "right"
            )
            n_contained = np.maximum(
                np.searchsorted(token_ends, high, "right")
                - np.searchsorted(token_starts, low),
                0,
            )
            counted_sections = pa.StructArray.from_arrays(
                [
                    names,
                    starts,
                    ends,
                    n_attributed,
                    (n_overlapping - n_contained) * (low < high),
                ],
                ["name", "start", "end", "n_tokens", "n_crossing"],
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in keep},
                    "n_tokens": np.diff(id_offsets) // encoder.id_type.itemsize,
                    "sections": pa.ListArray.from_arrays(
                        arrays.counts_to_offsets(n_sections).astype(np.int32),
                        counted_sections,
                    ),
                }
            )

    section_columns = [] if find_sections else [col("sections").cast(SECTIONS_TYPE)]
    input_df = docs_df.select(*dict.fromkeys([*keep, "text"]), *section_columns)
    return input_df.mapInArrow(count_tokens, schema)


def sentence_token_counts(
    spark: SparkSession, input_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence, attributing each token by its middle character."""
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    return attribute_tokens(docs_df, tokenizer_file, find_sections=sentence_sections)
