"""Quality filtering using fixed word-count rules, followed by the fraction of text in content lines.

A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) labels each line as content or
boilerplate. A transition score favours the same label on adjacent lines, so a short heading inside an article is
labelled content, while a well-formed line inside a menu is not. Scoring a corpus takes one scan and no shuffle.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, broadcast, col, floor, xxhash64

from sheetpress.llm import text_arrays as arrays
from sheetpress.llm.columns import resolve_output_columns

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30

# Prior weight of each line feature; positive values favour content. Share features are square-root transformed.
PRIOR_WEIGHTS = {
    "constant": 1.5,
    "log of the number of words": 0.3,
    "ends like a sentence": 1.0,
    "equals an earlier line": -1.0,
    "share of capitals": -3.0,
    "share of digits": -3.0,
    "share of symbols": -12.0,
    "share of other punctuation": -3.0,
    "share of words in repeated windows": -2.0,
    "share of words that repeat the one before": -4.0,
}
PRIOR_SELF_TRANSITION = 1.5
# Training sequences are built by concatenating runs of lines from different documents.
RUN_LINES = 4
SEQUENCE_LINES = 16

PLAIN, CAPITAL, DIGIT, SYMBOL, PUNCTUATION, CONTINUATION = BYTE_CLASSES = range(6)
BYTE_CLASS = np.full(256, PLAIN, np.uint8)
BYTE_CLASS[list(string.ascii_uppercase.encode())] = CAPITAL
BYTE_CLASS[list(string.digits.encode())] = DIGIT
BYTE_CLASS[list(string.punctuation.encode())] = PUNCTUATION
BYTE_CLASS[list(b"#*$%&|<>")] = SYMBOL
BYTE_CLASS[0x80:0xC0] = CONTINUATION

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature ``weights`` for content lines and ``stay``, the self-transition score."""

    weights: tuple[float, ...] = tuple(PRIOR_WEIGHTS.values())
    stay: float = PRIOR_SELF_TRANSITION


def viterbi(emissions: Sequence[float], transition: float) -> list[bool]:
    """Return the highest-scoring labels for one text's lines, with True for content. Ties resolve to content.

    With two labels, it is enough to track the score margin of the best path ending in content over the best path
    ending in boilerplate.
    """
    margins = accumulate(
        emissions,
        lambda acc, emission: emission
        + max(acc + transition, 0)
        - max(acc, transition),
    )
    labels, next_label_bias = [], 0.0
    for margin in reversed(list(margins)):
        labels.append(margin + next_label_bias >= 0)
        next_label_bias = transition if labels[-1] else -transition
    return labels[::-1]


def extract_line_features(
    texts: pa.Array,
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return the ``COUNT_COLUMNS`` and features of each non-blank line, and each text's offsets into those lines."""
    data, text_offsets = arrays.flatten_with_newlines(texts)
    starts, ends = arrays.word_spans(data)
    word_hashes = arrays.span_hashes(data, starts, ends)
    # Salt window and line hashes per text, so a single sort finds the duplicates within every text.
    salts = arrays.mix64(np.arange(len(texts), dtype=np.uint64))

    window_hashes, window_starts, n_windows = arrays.window_hashes(
        word_hashes, np.searchsorted(starts, text_offsets), REPEAT_WINDOW
    )
    window_hashes += np.repeat(salts, n_windows)
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    is_repeat_start = np.zeros(len(word_hashes), bool)
    is_repeat_start[window_starts[order[duplicates]]] = is_repeat_start[
        window_starts[order[duplicates + 1]]
    ] = True
    in_repeat = is_repeat_start.copy()
    for offset in range(1, REPEAT_WINDOW):
        in_repeat[offset:] |= is_repeat_start[:-offset]

    line_ends = np.flatnonzero(data == ord("\n"))
    line_starts = np.append(0, line_ends[:-1] + 1)
    first_word = np.searchsorted(starts, line_starts)
    n_words = np.diff(first_word, append=len(word_hashes))
    has_words = n_words > 0
    line_starts, line_ends, first_word, n_words = np.stack(
        [line_starts, line_ends, first_word, n_words]
    )[:, has_words]
    line_offsets = np.searchsorted(line_starts, text_offsets)

    line_hashes = arrays.span_hashes(data, line_starts, line_ends) + np.repeat(
        salts, np.diff(line_offsets)
    )
    is_duplicate = np.ones(len(line_hashes), np.int64)
    is_duplicate[np.unique(line_hashes, return_index=True)[1]] = 0

    classes = BYTE_CLASS.take(data)
    non_plain = np.flatnonzero(classes != PLAIN)
    class_counts = np.zeros((len(line_hashes), len(BYTE_CLASSES)), np.int64)
    np.add.at(
        class_counts.ravel(),
        np.searchsorted(line_ends, non_plain) * len(BYTE_CLASSES) + classes[non_plain],
        1,
    )
    word_chars = (
        np.add.reduceat(ends - starts, first_word) - class_counts[:, CONTINUATION]
    )
    n_repeat_words = np.add.reduceat(in_repeat, first_word, dtype=np.int64)
    repeats_previous = word_hashes == np.roll(word_hashes, 1)
    repeats_previous[first_word] = False

    features = np.column_stack(
        [
            np.ones(len(line_hashes)),
            np.log(np.minimum(n_words, 100)),
            np.isin(data[ends[first_word + n_words - 1] - 1], list(b'.?!"')),
            is_duplicate,
            np.sqrt(
                class_counts[:, [CAPITAL, DIGIT, SYMBOL, PUNCTUATION]]
                / np.maximum(word_chars, 1)[:, None]
            ),
            np.sqrt(n_repeat_words / n_words),
            np.sqrt(
                np.add.reduceat(repeats_previous, first_word, dtype=np.int64) / n_words
            ),
        ]
    )
    counts = dict(
        zip(
            COUNT_COLUMNS,
            (
                n_words,
                word_chars,
                class_counts[:, SYMBOL],
                is_duplicate,
                n_repeat_words,
            ),
        )
    )
    return counts, features, line_offsets


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 4000,
    max_lines: int = 16_000,
) -> LineModel:
    """Train on up to ``max_lines`` lines from up to ``max_documents`` in ``labels`` (``doc_id``, ``quality``).

    Labels are per document, so each line inherits its document's label: 1 for content, 0 for boilerplate. Short runs
    of lines are shuffled and concatenated to produce sequences with label transitions. Labels with a null id, a null
    value or no matching document are ignored, and conflicting labels resolve to 0. Returns the prior model unless
    both classes are present.
    """
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(bool_and(col("quality") == 1).alias("is_content"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, "text"):
            _, features, offsets = extract_line_features(batch["text"])
            doc_indices = np.repeat(np.arange(batch.num_rows), np.diff(offsets))
            yield pa.record_batch(
                {
                    "doc_hash": batch["doc_hash"].take(doc_indices),
                    "line_no": np.arange(len(doc_indices)) - offsets[doc_indices],
                    "is_content": batch["is_content"].take(doc_indices),
                    "features": pa.array(list(features), pa.list_(pa.float64())),
                }
            )

    lines = (
        examples.withColumn("doc_hash", xxhash64("doc_id", "text"))
        .mapInArrow(
            extract_features,
            "doc_hash long, line_no long, is_content boolean, features array<double>",
        )
        .orderBy(xxhash64("doc_hash", floor(col("line_no") / RUN_LINES)), "line_no")
        .limit(max_lines)
        .toArrow()
    )
    lines = lines[: lines.num_rows // SEQUENCE_LINES * SEQUENCE_LINES]
    is_content = lines["is_content"].to_numpy().reshape(-1, SEQUENCE_LINES)
    if is_content.all() or not is_content.any():
        return LineModel()
    features = lines["features"].combine_chunks().flatten().to_numpy()
    return fit_sequences(features.reshape(*is_content.shape, -1), is_content)


def fit_sequences(
    features: np.ndarray, is_content: np.ndarray, n_steps: int = 150
) -> LineModel:
    """Fit the CRF to equal-length labelled sequences, with a unit Gaussian prior centred on the prior weights.

    ``features`` has shape (sequence, line, feature). The log-likelihood gradient is the observed minus the expected
    feature sum, with expectations from the forward-backward algorithm in log odds. Weights are updated with Adam.
    """
    features = np.ascontiguousarray(features.swapaxes(0, 1))
    is_content = is_content.T
    prior = np.array([*PRIOR_WEIGHTS.values(), PRIOR_SELF_TRANSITION])
    observed = np.append(
        features[is_content].sum(axis=0), (is_content[1:] == is_content[:-1]).sum()
    )
    weights, mean, variance = prior.copy(), 0.0, 0.0
    for step in range(1, n_steps + 1):
        emissions, transition = (
            np.einsum("lsf,f->ls", features, weights[:-1]),
            weights[-1],
        )
        forward, backward = emissions.copy(), emissions.copy()
        for logits in (forward, backward[::-1]):
            for previous, current in pairwise(logits):
                current += np.logaddexp(previous + transition, 0) - np.logaddexp(
                    previous, transition
                )
        pair_logits = (
            transition
            + np.logaddexp(forward[:-1] + backward[1:], 0)
            - np.logaddexp(forward[:-1], backward[1:])
        )
        p_content, p_same_label = (
            0.5 + 0.5 * np.tanh(logits / 2)
            for logits in (forward + backward - emissions, pair_logits)
        )
        expected = np.append(
            np.einsum("ls,lsf->f", p_content, features), p_same_label.sum()
        )
        gradient = observed - expected - (weights - prior)
        mean = 0.9 * mean + 0.1 * gradient
        variance = 0.99 * variance + 0.01 * gradient**2
        weights += (
            0.2 * mean / (1 - 0.9**step) / (np.sqrt(variance / (1 - 0.99**step)) + 1e-9)
        )
    return LineModel(tuple(weights[:-1].tolist()), float(weights[-1]))


def score_quality(
    docs: DataFrame,
    model: LineModel,
    min_content_share: float = 0.5,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each document and flag whether it passes the quality filter.

    Returns the ``keep`` columns, the ``COUNT_COLUMNS``, ``base_failed``, ``kept``, ``content_share`` and
    ``line_is_content``. ``word_chars`` counts characters in words, ``n_symbols`` counts characters in ``#*$%&|<>``,
    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line, and ``n_repeat_words`` counts words in
    8-word windows that occur more than once.

    A text fails the base rules if it has fewer than 20 words or more than 30% repeated words. Otherwise it is kept if
    at least ``min_content_share`` of its word characters are in content lines. Blank lines are not labelled.

    Rows are scored independently on their full ``text``, including duplicates and rows with a null id. Null or blank
    text has zero counts and a zero share, and fails. Empty input gives empty output. Other columns are ignored, and a
    generated column replaces a ``keep`` column of the same name.
    """
    added_schema = ", ".join(
        [
            *(f"{name} long" for name in COUNT_COLUMNS),
            "content_share double, line_is_content array<boolean>",
        ]
    )
    keep, schema = resolve_output_columns(
        docs,
        [name for name in keep if name.lower() not in ("base_failed", "kept")],
        added_schema,
    )

    def label_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches_by_bytes(batches, "text"):
            counts, features, offsets = extract_line_features(batch["text"])
            emissions = (features * model.weights).sum(axis=1).tolist()
            is_content = np.zeros(len(emissions), bool)
            for start, stop in pairwise(offsets.tolist()):
                is_content[start:stop] = viterbi(emissions[start:stop], model.stay)
            totals = {
                name: np.diff(arrays.counts_to_offsets(values)[offsets])
                for name, values in counts.items()
            }
            content_chars = np.diff(
                arrays.counts_to_offsets(counts["word_chars"] * is_content)[offsets]
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in keep},
                    **totals,
                    "content_share": content_chars
                    / np.maximum(totals["word_chars"], 1),
                    "line_is_content": pa.ListArray.from_arrays(
                        offsets.astype(np.int32), is_content
                    ),
                }
            )

    labelled = docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        label_lines, schema
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return labelled.select(
        *keep,
        *COUNT_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & (col("content_share") >= min_content_share)).alias("kept"),
        "content_share",
        "line_is_content",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a line model trained on the quality labels."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return score_quality(docs, fit_line_model(docs, labels))
