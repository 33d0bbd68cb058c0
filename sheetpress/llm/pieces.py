"""SentencePiece encoding using a prefix table, and decoding.

A BPE model repeatedly merges the highest-scoring adjacent pair, choosing the leftmost on ties. A sequence of pieces
is the BPE encoding if and only if every adjacent pair is compatible: encoding their concatenated text yields the same
two pieces. Each prefix of a text therefore has a unique last piece, which ends there and is compatible with the last
piece of the preceding prefix. An Aho-Corasick automaton finds the pieces ending at each position, one forward pass
fills the table, and backtracking recovers the ids. Encoding is linear in the text length and needs no shuffle.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training data loaders read.
"""

import math
import os
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, sha2
from sentencepiece import SentencePieceProcessor

from sheetpress.llm import text_arrays as arrays
from sheetpress.llm.columns import resolve_output_columns

# The model's normaliser replaces spaces with this character.
SPACE_MARK = "▁"
CACHE_ENTRIES = 2**16
# Pair cache size for encoding-only jobs. Uses about 100 MB per worker.
LARGE_PAIR_COUNT = 2**19


class PrefixTableEncoder:
    """Encoder that matches SentencePiece ids for a BPE model with byte fallback and no user-defined pieces."""

    def __init__(self, model_proto: bytes, remembered_pairs: int = CACHE_ENTRIES):
        processor = self.processor = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        all_ids = list(range(processor.get_piece_size()))
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        ).tolist()
        pieces = processor.id_to_piece(normal_ids)
        self.ranks = {
            piece: -score
            for piece, score in zip(pieces, processor.get_score(normal_ids))
        }
        self.packed = {
            piece: token_id.to_bytes(4, "little")
            for piece, token_id in zip(pieces, normal_ids)
        }
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], "<u4"
        )
        self.states = {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        # Words can be encoded independently if no piece spans a word and the spaces after it.
        self.splits_words = not any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in pieces
        )
        self.memory = arrays.CachedWordEncoder(
            self._encode_words, max_bytes=2**23, slot_bits=21
        )
        self.step = lru_cache(CACHE_ENTRIES)(self._step)
        self.merges = lru_cache(CACHE_ENTRIES)(self._merges)
        self.compatible = lru_cache(remembered_pairs)(self._compatible)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids, including BOS and EOS. Nulls are treated as empty strings."""
        normalized = pa.array(
            [self.processor.normalize(text or "") for text in texts.to_pylist()],
            pa.large_string(),
        )
        data, offsets = arrays.flatten_bytes(normalized)
        first, second, third = SPACE_MARK.encode()
        space_positions = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        word_starts = space_positions[
            (np.diff(space_positions, prepend=-4) > 3) & self.splits_words
        ]
        bos, eos = (
            token_id.to_bytes(4, "little")
            for token_id in (self.processor.bos_id(), self.processor.eos_id())
        )
        return pc.binary_join_element_wise(
            bos, self.memory.encode(data, offsets, word_starts), eos, b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in sorted order, reusing the table entries for the prefix shared with the previous word."""
        step = self.step
        compatible = self.compatible
        packed = self.packed
        order = pc.sort_indices(words)
        states = [""]
        last_pieces = [""]
        prefix = ""
        encoded = []
        for word in words.take(order).cast(pa.string()).to_numpy(zero_copy_only=False):
            while not word.startswith(prefix):
                prefix = prefix[: len(prefix) * 15 // 16]
            end = len(prefix)
            del states[end + 1 :], last_pieces[end + 1 :]
            for character in word[end:]:
                end += 1
                state, matches = step(states[-1], character)
                for piece in matches:
                    if len(piece) == end or compatible(
                        last_pieces[end - len(piece)], piece
                    ):
                        states.append(state)
                        last_pieces.append(piece)
                        break
            ids = []
            while end:
                piece = last_pieces[end]
                ids.append(
                    packed.get(piece) or self.byte_ids[list(piece.encode())].tobytes()
                )
                end -= len(piece)
            encoded.append(b"".join(ids[::-1]))
            prefix = word
        return pa.array(encoded, pa.binary()).take(pc.sort_indices(order))

    def _step(self, state: str, character: str) -> tuple[str, tuple[str, ...]]:
        """Compute a transition on demand, returning the next state and the pieces ending there, longest first.

        A state is the longest suffix of the text that is a prefix of some piece. A piece never matches if merging
        its own text does not produce it. A single character always matches, since unknown ones use byte fallback.
        """
        text = state + character
        suffixes = [text[start:] for start in range(len(text) + 1)]
        matches = [
            piece
            for piece in suffixes[:-2]
            if piece in self.ranks and len(self.merges(piece)) == len(piece)
        ]
        return next(suffix for suffix in suffixes if suffix in self.states), (
            *matches,
            character,
        )

    def _merges(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the rank and resulting first and last symbols of each merge in a piece, followed by a sentinel."""
        symbols, merges = list(piece), []
        while len(symbols) > 1:
            rank, i = min(
                (self.ranks.get(a + b, math.inf), i)
                for i, (a, b) in enumerate(pairwise(symbols))
            )
            if rank == math.inf:
                break
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            merges.append((rank, symbols[0], symbols[-1]))
        return [*merges, (math.inf, "", "")]

    def _compatible(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in priority order and check that no cross-boundary merge takes precedence."""
        left_merges = iter(self.merges(left))
        right_merges = iter(self.merges(right))
        (left_rank, _, next_tail), (right_rank, next_head, _) = next(left_merges), next(
            right_merges
        )
        tail, head = left[-1], right[0]
        while True:
            boundary_rank = self.ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                tail = next_tail
                left_rank, _, next_tail = next(left_merges)
            else:
                head = next_head
                right_rank, next_head, _ = next(right_merges)


def encode_pieces(
    docs: DataFrame,
    model_file: str,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
    remembered_pairs: int = CACHE_ENTRIES,
) -> DataFrame:
    """Encode each row's full ``text`` as packed ``ids``, including BOS and EOS, and pass through the ``keep`` columns.

    Null text is treated as empty and yields only BOS and EOS. Rows are encoded independently, including duplicates
    and rows with a null id, and empty input gives empty output. Other columns are ignored, and a generated column
    replaces a ``keep`` column of the same name. ``model_file`` is read only on the driver.

    With ``round_trip``, the same task also decodes the ids into ``decoded``, which avoids a second Python worker.
    ``remembered_pairs`` is the pair cache size. Raising it trades memory for fewer compatibility checks and does not
    affect the ids.
    """
    keep, schema = resolve_output_columns(
        docs, keep, "ids binary, decoded string" if round_trip else "ids binary"
    )
    model_proto = Path(model_file).read_bytes()
    validation_encoder = PrefixTableEncoder(model_proto)
    pieces = list(validation_encoder.ranks)
    sample = "".join(pieces[:256] + pieces[::128]) + "\U0010fffd"
    expected = validation_encoder.processor.encode(sample, add_bos=True, add_eos=True)
    if (
        validation_encoder.encode(pa.array([sample]))[0].as_py()
        != np.array(expected, "<u4").tobytes()
    ):
        raise ValueError(
            f"{model_file} is not a BPE model with byte fallback and without user-defined pieces."
        )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Scope the encoder to the task. Workers are reused and would otherwise retain its tables in later jobs.
        encoder = None
        for batch in arrays.slice_batches_by_bytes(batches, "text"):
            encoder = encoder or PrefixTableEncoder(model_proto, remembered_pairs)
            columns = {name: batch[name] for name in keep} | {
                "ids": encoder.encode(batch["text"])
            }
            if round_trip:
                columns["decoded"] = _decode(encoder.processor, columns["ids"])
            yield pa.record_batch(columns)

    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        encode_batches, schema
    )


def decode_pieces(
    df: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's packed ``ids`` into ``decoded`` text and pass through the ``keep`` columns.

    BOS and EOS are dropped, and null ``ids`` are treated as empty. Other columns are handled as in ``encode_pieces``.
    """
    keep, schema = resolve_output_columns(df, keep, "decoded string")
    model_proto = Path(model_file).read_bytes()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model_proto)
        for batch in arrays.slice_batches_by_bytes(batches, "ids"):
            yield pa.record_batch(
                {name: batch[name] for name in keep}
                | {"decoded": _decode(processor, batch["ids"])}
            )

    return df.select(*dict.fromkeys([*keep, "ids"])).mapInArrow(decode_batches, schema)


def _decode(processor: SentencePieceProcessor, ids: pa.Array) -> pa.Array:
    packed, offsets = arrays.flatten_bytes(ids)
    rows = np.split(packed.view("<u4"), offsets[1:-1] // 4)
    return pa.array([processor.decode(row.tolist()) for row in rows], pa.string())


def piece_round_trip(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text."""
    model_file = model_file or os.path.join(
        os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return encode_pieces(
        docs, model_file, round_trip=True, remembered_pairs=LARGE_PAIR_COUNT
    ).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
