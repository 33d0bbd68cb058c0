"""Vectorized byte, word and hash operations on Arrow text batches that avoid creating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A word is a sequence of bytes other than ASCII whitespace.
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

RELEASE_BYTES = 2**22
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = 2**19
) -> Iterator[pa.RecordBatch]:
    """Split batches into row slices with about ``target_bytes`` of ``column`` each, plus at most one large value.

    Python workers are reused across tasks, so unused Arrow memory is periodically released to the OS.
    """
    bytes_since_release = RELEASE_BYTES
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        slice_starts = np.flatnonzero(np.diff(end_offsets // target_bytes, prepend=-1))
        for start, stop in pairwise([*slice_starts, batch.num_rows]):
            if bytes_since_release >= RELEASE_BYTES:
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()
                bytes_since_release = 0
            yield batch.slice(start, stop - start)
            bytes_since_release += target_bytes


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets (from 0 to the total length), treating nulls as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting ``values`` at the given element offsets. Inverse of ``flatten_bytes``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flatten_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``flatten_bytes``, but append a newline to each text so that no word or line spans two texts."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    return flatten_bytes(
        pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(b""), empty, newline
        )
    )


def word_spans(
    data: np.ndarray, is_word_byte: np.ndarray = NOT_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of bytes flagged in the ``is_word_byte`` lookup table."""
    boundaries = np.flatnonzero(
        np.diff(is_word_byte.take(data), prepend=False, append=False)
    )
    return boundaries[0::2], boundaries[1::2]


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``counts``, starting at 0 and ending with the total."""
    return np.cumulative_sum(counts, dtype=np.int64, include_initial=True)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, reading in 8-byte chunks."""
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = mix64(uint64_windows[starts] & LOW_BYTES.take(lengths, mode="clip"))

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(np.ones_like(n_tail_chunks), n_tail_chunks)
    chunk_starts = np.repeat(starts[long_spans], n_tail_chunks) + 8 * chunk_indices
    chunks = uint64_windows[chunk_starts] & LOW_BYTES.take(
        np.repeat(ends[long_spans], n_tail_chunks) - chunk_starts, mode="clip"
    )
    hashes[long_spans] += np.add.reduceat(
        mix64(chunks + chunk_indices.view(np.uint64) * GOLDEN_RATIO),
        counts_to_offsets(n_tail_chunks)[:-1],
    )
    return mix64(hashes + lengths.view(np.uint64))


def window_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash the word n-grams within each text. Return the hashes, their first word indices and the count per text."""
    counts = np.maximum(np.diff(offsets) - ngram_size + 1, 0)
    ngram_starts = concat_ranges(offsets[:-1], counts)
    hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for i in range(ngram_size):
        hashes *= GOLDEN_RATIO
        hashes += word_hashes[i : i + len(hashes)]
    return mix64(hashes[ngram_starts]), ngram_starts, counts


class CachedWordEncoder:
    """Encodes texts word by word, caching the token ids of each word.

    ``encode_words`` maps a binary array of words to a binary array of their packed ids. The cache is direct-mapped:
    each word hashes to one slot, and lookups compare the full word, so a collision only causes a cache miss.
    When the cache is full, the newer half is evicted, because frequent words tend to be seen first.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.Array],
        max_bytes: int = 2**24,
        slot_bits: int = 22,
    ):
        self.encode_words = encode_words
        self.max_bytes = max_bytes
        self.slot_bits = slot_bits
        # Unused slots point to an empty sentinel, which never matches a real word.
        self.words = self.ids = pa.array([b""], pa.binary())
        self.slots = np.zeros(2**slot_bits, np.int32)

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, word_starts: np.ndarray
    ) -> pa.Array:
        """Split the output of ``flatten_bytes`` into words at ``word_starts`` and return each text's packed ids."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[word_starts] = is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets)
        slots = (
            span_hashes(data, word_offsets[:-1], word_offsets[1:])
            >> (64 - self.slot_bits)
        ).view(np.int64)
        cache_indices = self.slots.take(slots)
        misses = np.flatnonzero(
            pc.not_equal(self.words.take(cache_indices), words).to_numpy(
                zero_copy_only=False
            )
        )

        new_words = words.take(misses).dictionary_encode()
        new_ids = self.encode_words(new_words.dictionary)
        cache_indices[misses] = len(self.words) + new_words.indices.to_numpy()
        self.words, self.ids = pa.concat_arrays(
            [self.words, new_words.dictionary]
        ), pa.concat_arrays([self.ids, new_ids])
        self.slots[slots[misses]] = cache_indices[misses]

        packed_ids, id_offsets = flatten_bytes(self.ids.take(cache_indices))
        while self.words.nbytes > self.max_bytes and len(self.words) > 1:
            n_retained = len(self.words) // 2
            self.slots[self.slots >= n_retained] = 0
            self.words, self.ids = self.words[:n_retained], self.ids[:n_retained]
        return to_binary_array(
            packed_ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )
