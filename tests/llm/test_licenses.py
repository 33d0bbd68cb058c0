import math
import random
import re

import pytest

from sheetpress.llm.licenses import NOTICE_TEMPLATES, license_report, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    ascii_lower,
    documents,
    generate_text,
    write_corpus,
)
from tests.support import sort_rows, collect_sorted_rows

PHRASES = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}
EXPECTED_LABELS = {
    "CC-BY cc_by\ncc, cc BY!": "cc-by",
    "Licensed under CC BY-NC 4.0. ALL  RIGHTS\tRESERVED": "cc-by,cc-by-nc,reserved",
    "GNU General Public License, version 3": "gpl,gpl-3.0",
    "MIT License": "mit",
    "Licensed under the Apache License, Version 2.0.": "apache,apache-2.0",
    "ccby écc by cc by cc by2 all rights are reserved public general license; mit der License; all rights": "",
    "This is free and unencumbered software released into the wild": "",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by,cc-by-nc,cc-by-nc-nd",
    "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by,cc-by-nc,cc-by-nc-sa",
    "SPDX-License-Identifier: AGPL-3.0-or-later": "agpl",
    "SPDX-License-Identifier: LGPL-2.1-only": "lgpl",
    "SPDX-License-Identifier: MPL-2.0": "mpl",
    "I was put on cc by mistake": "cc-by",
    generate_text(12, 40_000) + " general public license": "gpl",
}


def expected_base_columns(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = [
        (start, label)
        for start in range(len(words))
        for phrase, label in PHRASES.items()
        if words[start] == phrase[0]
        and tuple(words[start : start + len(phrase)]) == phrase
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_report_matches_brute_force_without_python_udfs_or_shuffle(spark, tmp_path):
    rows = EDGE_CASE_ROWS + list(enumerate(EXPECTED_LABELS))
    report = license_report(spark, write_corpus(tmp_path, rows))
    assert not re.search(
        "Python|Arrow|Exchange|from_json",
        report._jdf.queryExecution().executedPlan().toString(),
    )
    actual = collect_sorted_rows(report)
    expected = sort_rows(
        (doc_id, *expected_base_columns(text), EXPECTED_LABELS.get(text, ""))
        for doc_id, text in rows
    )
    assert [row[:-1] for row in actual] == expected
    assert all(0 < score <= 1 if labels else score == 0 for *_, labels, score in actual)
    scores = {dict(rows)[row[0]]: row[-1] for row in actual}
    true_positive_scores = [
        score
        for text, score in scores.items()
        if (text or "").startswith(("Creative", "SPDX", "Licensed"))
    ]
    assert scores["I was put on cc by mistake"] < 0.5 < min(true_positive_scores)


def test_labels_match_brute_force_template_search(spark):
    rng, texts = random.Random(4), []
    templates = [
        [
            (word, index % 2)
            for index, part in enumerate(re.split("[{}]", text.lower()))
            for word in re.findall(r"\w+", part)
        ]
        for _, text in NOTICE_TEMPLATES
    ]
    for _ in range(300):
        words = [
            word
            for template in rng.choices(templates, k=3)
            for word, _ in template[rng.randrange(6) :]
        ]
        texts.append(
            [
                word if rng.random() < 0.9 else "other"
                for word in words
                if rng.random() < 0.95
            ]
        )

    def matches_template(words, template):
        words_by_position = dict(enumerate(words))
        return any(
            all(
                words_by_position.get(start + offset) == word
                for offset, (word, is_key) in enumerate(template)
                if is_key
            )
            for start in range(-len(template), len(words))
        )

    docs = spark.createDataFrame(documents(enumerate(map(" ".join, texts))))
    actual = collect_sorted_rows(
        scan_licenses(docs, NOTICE_TEMPLATES, ["doc_id", "n_words"]),
        "doc_id",
        "n_words",
        "notices.label",
    )
    assert [(n_words, set(labels)) for _, n_words, labels in actual] == [
        (
            len(words),
            {
                label
                for (label, _), template in zip(NOTICE_TEMPLATES, templates)
                if matches_template(words, template)
            },
        )
        for words in texts
    ]


def test_every_template_matches_its_own_text(spark):
    rows = [
        (index, "See: " + re.sub("[{}]", "", text))
        for index, (_, text) in enumerate(NOTICE_TEMPLATES)
    ]
    notices = dict(
        collect_sorted_rows(
            scan_licenses(spark.createDataFrame(documents(rows)), NOTICE_TEMPLATES),
            "doc_id",
            "notices",
        )
    )
    assert all(
        (index, label, 1, 1.0) in notices[index]
        for index, (label, _) in enumerate(NOTICE_TEMPLATES)
    )


def test_score_is_matched_fraction_of_idf_weight(spark):
    docs = spark.createDataFrame(
        documents([(1, "open terms"), (2, "terms"), (3, "terms of ours")])
    )
    idf_ours = 1 + math.log(4 / 2)
    idf_open = 1 + math.log(4 / 2)
    idf_terms = 1.0
    assert collect_sorted_rows(
        scan_licenses(docs, [("own", "Ours: {open terms}")]), "doc_id", "notices"
    ) == [
        (
            1,
            [
                (
                    0,
                    "own",
                    -1,
                    round(
                        (idf_open + idf_terms) / (idf_ours + idf_open + idf_terms), 6
                    ),
                )
            ],
        ),
        (2, []),
        (3, []),
    ]


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(spark.createDataFrame(documents([])), [("own", "no braces")])


def test_empty_table(spark, tmp_path):
    assert license_report(spark, write_corpus(tmp_path, [])).collect() == []
