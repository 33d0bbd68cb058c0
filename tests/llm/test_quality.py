import string
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from sheetpress.llm.quality import (
    COUNT_COLUMNS,
    LineModel,
    fit_line_model,
    fit_sequences,
    score_quality,
    quality_verdicts,
    viterbi,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows, get_sample_dir


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def path_score(labels, emissions, self_transition):
    return sum(np.multiply(labels, emissions)) + self_transition * sum(
        a == b for a, b in pairwise(labels)
    )


@given(st.lists(st.integers(-4, 4), max_size=7), st.integers(-2, 3))
def test_viterbi_finds_optimal_path(emissions, self_transition):
    best_score = max(
        path_score(labels, emissions, self_transition)
        for labels in product([0, 1], repeat=len(emissions))
    )
    assert (
        path_score(viterbi(emissions, self_transition), emissions, self_transition)
        == best_score
    )


def test_viterbi_resolves_ties_as_content():
    assert viterbi([0, 0], 1) == [True, True]


def test_training_reaches_optimum_of_brute_force_likelihood():
    rng = np.random.default_rng(2)
    features = rng.random((12, 4, 10))
    is_content = rng.random((12, 4)) < 0.6
    prior = np.array([*LineModel().weights, LineModel().stay])

    def objective(weights):
        total = -np.sum((weights - prior) ** 2) / 2
        for emissions, labels in zip(features @ weights[:-1], is_content):
            path_scores = [
                path_score(path, emissions, weights[-1])
                for path in product([0, 1], repeat=4)
            ]
            total += path_score(labels, emissions, weights[-1]) - np.logaddexp.reduce(
                path_scores
            )
        return total

    model = fit_sequences(features, is_content)
    fitted = np.array([*model.weights, model.stay])
    assert all(
        objective(fitted + delta) < objective(fitted)
        for delta in [*np.eye(11) / 20, *-np.eye(11) / 20]
    )


def test_base_counts_match_brute_force(spark, tmp_path):
    phrase = "a b c d e f g h i"
    filler = [f"w{i}" for i in range(42)]
    rows = EDGE_CASE_ROWS + list(
        enumerate(
            [
                "same\nsame\r\n same\n\n \n \nsame",
                "#a *b $c %d &e |f <g> +h",
                " ".join([phrase, *filler, phrase]),
                " ".join([phrase, *filler[1:], phrase]),
                phrase,
                phrase,
                "z " * 8,
                "z " * 9,
                generate_text(10, 19),
                generate_text(11, 20),
            ]
        )
    )
    edge_case_labels = [
        (None, 1, 0),
        (0, None, 0),
        (9100, 1, 0),
        (9100, 1, 0),
        (9000, 0, 0),
        (55_555, 0, 0),
    ]
    data_dir = write_corpus(tmp_path, rows, edge_case_labels)
    actual = collect_sorted_rows(
        quality_verdicts(spark, data_dir),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
    )
    assert [row[:-1] for row in actual] == sort_rows(
        (doc_id, *expected_base_counts(text)) for doc_id, text in rows
    )
    assert not any(failed and kept for *_, failed, kept in actual)
    assert {row[0]: row[-2] for row in actual if row[0] in (2, 3, 8, 9)} == {
        2: False,
        3: True,
        8: True,
        9: False,
    }


def test_labels_lines_in_context_and_keeps_documents_by_content_ratio(spark):
    article = [generate_text(seed, 40).replace("\n", " ") for seed in (20, 21)]
    menu = [f"Home{i} | News{i} | Shop{i} | Login{i} >>" for i in range(30)]
    texts = [
        [*menu[:2], article[0], "FAQ", article[1]],
        [*menu[:15], "FAQ", *menu[15:], article[0]],
    ]
    docs = spark.createDataFrame(
        documents(enumerate("\n\n".join(lines) for lines in texts))
    )
    assert collect_sorted_rows(
        score_quality(docs, LineModel()), "doc_id", "kept", "line_is_content"
    ) == [
        (0, True, [False, False, True, True, True]),
        (1, False, [False] * 31 + [True]),
    ]


def test_score_quality_matches_brute_force_and_overwrites_conflicting_columns(spark):
    rng, model = np.random.default_rng(3), LineModel()

    def generate_line():
        text = generate_text(
            int(rng.integers(10**9)), int(rng.integers(1, 14))
        ).replace("\n", " ")
        return [text, text[:-1], text.replace(" ", " | "), f"{text} 1984 >>"][
            rng.integers(4)
        ]

    def extract_features(text, previous_lines):
        words = split_words(text)
        symbols, chars = set("#*$%&|<>"), "".join(words)
        char_classes = (
            string.ascii_uppercase,
            string.digits,
            symbols,
            set(string.punctuation) - symbols,
        )
        char_ratios = [
            sum(char in char_class for char in chars) / len(chars)
            for char_class in char_classes
        ]
        adjacent_repeat_ratio = sum(
            left == right for left, right in pairwise(words)
        ) / len(words)
        return [
            1,
            np.log(len(words)),
            text[-1] in '.?!"',
            text in previous_lines,
            *np.sqrt([*char_ratios, 0, adjacent_repeat_ratio]),
        ]

    def is_kept(lines):
        emissions = [
            np.dot(extract_features(text, lines[:i]), model.weights)
            for i, text in enumerate(lines)
        ]
        best_path = max(
            product([1, 0], repeat=len(lines)),
            key=lambda labels: path_score(labels, emissions, model.stay),
        )
        line_lengths = [len("".join(split_words(text))) for text in lines]
        return not expected_base_counts("\n".join(lines))[-1] and 2 * np.dot(
            best_path, line_lengths
        ) >= sum(line_lengths)

    texts = [[generate_line() for _ in range(rng.integers(1, 8))] for _ in range(200)]
    docs = spark.createDataFrame(
        documents(enumerate("\n".join(lines) for lines in texts))
    )
    actual = collect_sorted_rows(
        score_quality(docs, model, keep=["doc_id", "n_words", "kept"]), "doc_id", "kept"
    )
    assert (
        actual == list(enumerate(map(is_kept, texts)))
        and 40 < sum(kept for _, kept in actual) < 160
    )


def test_held_out_accuracy(spark):
    docs, labels = (
        spark.read.parquet(f"{get_sample_dir('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_train = col("doc_id") % 2 == 0
    scored_df = score_quality(
        docs, fit_line_model(docs, labels.filter(is_train))
    ).filter(~col("base_failed"))
    held_out_df = scored_df.join(labels.filter(~is_train), "doc_id")
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates == pytest.approx({0: 0, 1: 1}, abs=0.01)


def test_empty_table(spark, tmp_path):
    assert quality_verdicts(spark, write_corpus(tmp_path, [])).collect() == []
