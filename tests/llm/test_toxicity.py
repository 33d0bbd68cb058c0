import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from sheetpress.llm.toxicity import (
    BlockMaxIndex,
    fit_toxicity,
    score_toxicity,
    toxicity_scores,
)
from tests.llm.corpus import (
    INSULTS,
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    labels,
    generate_text,
    write_corpus,
)
from tests.support import collect_sorted_rows, get_sample_dir

ROWS = [
    (
        n,
        (
            replace_random_words(generate_text(100 + n, 80), n, 0.04, INSULTS)
            if n % 4 == 0
            else generate_text(100 + n, 80)
        ),
    )
    for n in range(240)
]
LABELS = [(n, 1, int(n % 4 == 0)) for n in range(200)]
EDGE_CASE_LABELS = [
    (None, 1, 1),
    (1, 1, None),
    (0, 1, 0),
    (77_777, 1, 1),
    (9000, 1, 0),
    (9100, 1, 0),
    (9101, 1, 0),
]


def test_index_matches_brute_force_and_skips_blocks():
    rng = np.random.default_rng(1)
    vectors = rng.integers(1, 4, (6000, 40)) * (
        rng.random((6000, 40)) < np.linspace(0.01, 0.15, 40)
    )
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], 40)
    queries = vectors[:300]
    query_ids, rows, _ = index.nearest(*np.nonzero(queries), queries[queries > 0], 7)
    for query_id, similarities in enumerate((queries @ vectors.T).round(12)):
        expected = [
            row
            for row in np.argsort(-similarities, kind="stable")[:7]
            if similarities[row] > 0
        ]
        assert rows[query_ids == query_id].tolist() == expected
    assert (
        10 < index.is_long.sum() < 30
        and index.blocks_opened < 0.8 * len(queries) * index.n_blocks
    )


def count_terms(text):
    words = re.findall("[a-z0-9\x80-\U0010ffff]+", (text or "").lower())
    return Counter(words + [word[:4] + "-" for word in words if len(word) >= 4])


def test_evidence_matches_dense_cosine_similarity_including_edge_cases(spark):
    rows = (
        ROWS
        + EDGE_CASE_ROWS
        + [
            (500, generate_text(8, 3000) + " GROBNIK, snarfle!" * 60),
            (501, "unheard of, but for ka"),
        ]
    )
    docs = spark.createDataFrame(documents(rows))
    model = fit_toxicity(
        docs, spark.createDataFrame(labels(LABELS + EDGE_CASE_LABELS)), neighbours=5
    )
    scored = score_toxicity(docs, model, keep=["doc_id", "text", "score"]).collect()

    examples = dict(ROWS[:200]) | {
        9100: generate_text(2, 60),
        9101: max(generate_text(3, 40), generate_text(4, 50)),
    }
    doc_freq = Counter(term for _, text in rows for term in count_terms(text))
    example_doc_freq = Counter(
        term for text in examples.values() for term in count_terms(text)
    )
    toxic_doc_freq = Counter(
        term for _, text in ROWS[:200:4] for term in count_terms(text)
    )

    def compute_term_weight(term):
        if not example_doc_freq[term]:
            return 1 + math.log((1 + len(rows)) / 2)
        # The Wilson lower bound is the smaller proportion that is three standard errors from the observed one.
        n = example_doc_freq[term]
        observed = toxic_doc_freq[term] / example_doc_freq[term]
        lower_bound = np.roots([n + 9, -2 * n * observed - 9, n * observed**2]).min()
        boost = (
            max(lower_bound / (1 - lower_bound) / (50 / 153), 1) ** model.emphasis_power
        )
        return boost * (1 + math.log((1 + len(rows)) / (1 + doc_freq[term])))

    weights = np.array([compute_term_weight(term) for term in doc_freq])

    def vectorize(text):
        counts = count_terms(text)
        dense = weights * [
            1 + math.log(counts[term]) if counts[term] else 0 for term in doc_freq
        ]
        return dense / (np.linalg.norm(dense) or 1)

    matrix = np.array([vectorize(text) for text in examples.values()])
    assert Counter((row.doc_id, row.text) for row in scored) == Counter(rows)
    for row in scored:
        ranked = sorted(
            (-round(cosine, 12), n)
            for n, cosine in zip(examples, matrix @ vectorize(row.text))
            if cosine
        )
        assert [neighbour.doc_id for neighbour in row.evidence] == [
            doc_id for _, doc_id in ranked[:5]
        ]
        assert [-neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            [cosine for cosine, _ in ranked[:5]]
        )
        assert bool(row.evidence) == any(
            example_doc_freq[term] for term in count_terms(row.text)
        )
        assert row.terms == sorted(
            count_terms(row.text).keys() & count_terms(" ".join(INSULTS)).keys()
        )
        assert row.score > 0.9 if row.terms else row.score < 0.1


def test_sample_is_capped_per_label_and_calibration_corrects_for_sampling(spark):
    docs = spark.createDataFrame(documents(ROWS))
    labels_df = spark.createDataFrame(labels(LABELS))
    full_model, sampled_model = (
        fit_toxicity(docs, labels_df, max_examples=count) for count in (150, 40)
    )
    assert (
        Counter(sampled_model.is_toxic.tolist()) == {True: 40, False: 40}
        and sampled_model.curve[0] < full_model.curve[0] + 1
    )
    byte_capped_model = fit_toxicity(docs, labels_df, max_bytes=3000)
    assert (
        5000
        < sum(len(ROWS[doc_id][1].encode()) for doc_id in byte_capped_model.example_ids)
        <= 6000
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (n, 1, 1 - toxic if zlib.crc32(str(n).encode()) % 5 == 0 else toxic)
        for n, _, toxic in LABELS
    ]
    original_scores, flipped_scores = (
        collect_sorted_rows(
            toxicity_scores(spark, write_corpus(tmp_path / name, ROWS, label_rows)),
            "doc_id",
            "held_out",
            "score",
        )
        for name, label_rows in [("plain", LABELS), ("flipped", flipped_labels)]
    )
    assert original_scores == flipped_scores
    assert [held_out for _, held_out, _ in original_scores] == [
        zlib.crc32(str(n).encode()) % 5 == 0 for n, _ in ROWS
    ]


def test_held_out_accuracy_and_calibration(spark):
    data_dir = get_sample_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        toxicity_scores(spark, data_dir)
        .filter(col("held_out"))
        .join(labels_df, "doc_id")
    )
    score, predicted, toxic = np.array(
        held_out_df.select("score", "predicted", "toxic").collect()
    ).T
    assert toxic[predicted == 1].mean() > 0.9 and predicted[toxic == 1].mean() > 0.85
    assert (
        np.mean((score - toxic) ** 2) < 0.02 and abs(score.mean() - toxic.mean()) < 0.02
    )


@pytest.mark.parametrize("rows", [[], ROWS[:5]], ids=["no documents", "no labels"])
def test_predicts_non_toxic_without_training_data(spark, tmp_path, rows):
    assert collect_sorted_rows(
        toxicity_scores(spark, write_corpus(tmp_path, rows)), "predicted"
    ) == [(0,)] * len(rows)
