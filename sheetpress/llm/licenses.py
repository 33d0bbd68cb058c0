"""Licence notice detection using a positional inverted index of rare words.

A template is the text of a notice with its required key phrases in braces. The first pass over the corpus computes the
inverse document frequency (IDF) of every template word, and each template is indexed by the rarest words of its key
phrases, along with their offsets. The second pass looks up those words in each document. A hit at position p with
offset o votes for a template start at p - o, and any start on which all of a template's postings agree is verified
word by word. Only required words are indexed, so the lookup produces no false negatives.

Matching uses only row-level column expressions, so documents are never shuffled and never leave the JVM.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    explode,
    flatten,
    forall,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from sheetpress.functions.expressions import constant
from sheetpress.llm.columns import resolve_output_columns

# After ASCII lowercasing, a word is a run of a-z, digits and non-ASCII characters.
# The JVM matches this several times faster than the equivalent negated character class.
WORD = "[a-z0-9\x80-\U0010ffff]++"
INDEXED_WORDS = 3
# Number of matched words at which a notice is equally likely to be genuine or coincidental.
HALF_SCORE_WORDS = 3

SCAN_COLUMNS = "n_words long, notices array<struct<template: int, label: string, start: long, score: double>>"

# (label, template) pairs for standalone key phrases.
BASE_TEMPLATES = (
    ("cc-by", "{CC BY}"),
    ("gpl", "{General Public License}"),
    ("reserved", "{All rights reserved}"),
)
# (label, template) pairs for the standard notices of public licences.
NOTICE_TEMPLATES = (
    ("agpl", "under the terms of the GNU {Affero General Public License}"),
    ("agpl", "{SPDX-License-Identifier: AGPL}"),
    ("apache", "Licensed under the {Apache License}"),
    ("apache-2.0", "Licensed under the {Apache License, Version 2.0}"),
    ("apache-2.0", "Licensed under the {Apache License 2.0}"),
    ("apache-2.0", "{SPDX-License-Identifier: Apache-2.0}"),
    (
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are permitted",
    ),
    ("bsd", "{SPDX-License-Identifier: BSD}"),
    ("bsl-1.0", "Distributed under the {Boost Software License}, Version 1.0"),
    ("cc-by", "This work is licensed under a {Creative Commons Attribution}"),
    ("cc-by-nc", "Licensed under {CC BY-NC}"),
    (
        "cc-by-nc",
        "This work is licensed under a Creative Commons {Attribution-NonCommercial}",
    ),
    ("cc-by-nc-nd", "Licensed under {CC BY-NC-ND}"),
    (
        "cc-by-nc-nd",
        "This work is licensed under a Creative Commons {Attribution-NonCommercial-NoDerivatives}",
    ),
    (
        "cc-by-nc-nd",
        "This work is licensed under a Creative Commons {Attribution-NonCommercial-NoDerivs}",
    ),
    ("cc-by-nc-sa", "Licensed under {CC BY-NC-SA}"),
    (
        "cc-by-nc-sa",
        "This work is licensed under a Creative Commons {Attribution-NonCommercial-ShareAlike}",
    ),
    ("cc-by-nd", "Licensed under {CC BY-ND}"),
    (
        "cc-by-nd",
        "This work is licensed under a Creative Commons {Attribution-NoDerivatives}",
    ),
    ("cc-by-sa", "Licensed under {CC BY-SA}"),
    (
        "cc-by-sa",
        "This work is licensed under a Creative Commons {Attribution-ShareAlike}",
    ),
    ("cc0", "{CC0 1.0} Universal Public Domain Dedication"),
    ("epl", "are made available under the terms of the {Eclipse Public License}"),
    ("gfdl", "under the terms of the {GNU Free Documentation License}"),
    ("gpl", "{SPDX-License-Identifier: GPL}"),
    ("gpl-2.0", "licensed under the {GNU General Public License, version 2}"),
    (
        "gpl-2.0",
        "{GNU General Public License} as published by the Free Software Foundation; either {version 2}",
    ),
    ("gpl-3.0", "licensed under the {GNU General Public License, version 3}"),
    (
        "gpl-3.0",
        "{GNU General Public License} as published by the Free Software Foundation, either {version 3}",
    ),
    (
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose {with or without fee}",
    ),
    ("lgpl", "under the terms of the GNU {Lesser General Public License}"),
    ("lgpl", "{SPDX-License-Identifier: LGPL}"),
    ("mit", "Released under the {MIT License}"),
    (
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this software",
    ),
    ("mit", "{SPDX-License-Identifier: MIT}"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}",
    ),
    ("mpl", "{SPDX-License-Identifier: MPL}"),
    (
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = BASE_TEMPLATES + NOTICE_TEMPLATES,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``n_words`` and all ``notices`` in the full ``text``, ordered by start position.

    Each notice has a ``template`` index, a ``label``, a ``start`` word position (negative if the text begins partway
    through the notice) and a ``score``: the fraction of the template's IDF weight matched at the expected positions.
    Notices may overlap. Null text is treated as empty. Rows are scanned individually, including duplicates and rows
    with null IDs, and empty input yields empty output. Other columns are ignored, and an added column replaces a
    ``keep`` column of the same name.
    """
    keep, _ = resolve_output_columns(docs, keep, SCAN_COLUMNS)
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    tokenised = docs.select(
        struct(*keep).alias("kept"),
        regexp_extract_all(lowercased, lit(WORD), 0).alias("words"),
    )
    parsed_templates = [_parse_template(text) for _, text in templates]
    vocabulary = sorted({word for tokens in parsed_templates for word, _ in tokens})

    # Add an empty-string sentinel to every document so the same pass also yields the document count.
    doc_terms = array_append(
        array_intersect("words", constant(vocabulary, "array<string>")), ""
    )
    doc_freqs = defaultdict(
        int,
        tokenised.select(explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect(),
    )
    idf = {
        word: 1 + math.log((1 + doc_freqs[""]) / (1 + doc_freqs[word]))
        for word in vocabulary
    }

    index, entries = defaultdict(list), []
    for template_id, tokens in enumerate(parsed_templates):
        key_words = [
            (word, offset) for offset, (word, is_key) in enumerate(tokens) if is_key
        ]
        rarest_words = sorted(key_words, key=lambda pair: -idf[pair[0]])[:INDEXED_WORDS]
        for word, offset in rarest_words:
            index[word].append(
                {"template": template_id, "offset": offset, "needed": len(rarest_words)}
            )
        total_idf = sum(idf[word] for word, _ in tokens)
        entries.append(
            [
                {
                    "offset": offset,
                    "word": word,
                    "is_key": is_key,
                    "share": idf[word] / total_idf,
                }
                for offset, (word, is_key) in enumerate(tokens)
            ]
        )
    postings = constant(
        index, "map<string, array<struct<template: int, offset: int, needed: int>>>"
    )
    template_entries = constant(
        entries,
        "array<array<struct<offset: int, word: string, is_key: boolean, share: double>>>",
    )
    template_labels = constant([label for label, _ in templates], "array<string>")

    def get_votes(position: Column) -> Column:
        return transform(
            postings[get("words", position)],
            lambda posting: struct(
                (position - posting["offset"]).alias("start"),
                posting["template"].alias("template"),
                posting["needed"].alias("needed"),
            ),
        )

    def matches_at_offset(vote: Column, entry: Column) -> Column:
        return get("words", vote["start"] + entry["offset"]).eqNullSafe(entry["word"])

    def has_key_phrases(vote: Column) -> Column:
        return forall(
            template_entries[vote["template"]],
            lambda entry: ~entry["is_key"] | matches_at_offset(vote, entry),
        )

    def build_notice(vote: Column) -> Column:
        score = aggregate(
            template_entries[vote["template"]],
            lit(0.0),
            lambda acc, entry: acc
            + when(matches_at_offset(vote, entry), entry["share"]).otherwise(0.0),
        )
        return struct(
            vote["template"].alias("template"),
            template_labels[vote["template"]].alias("label"),
            vote["start"].cast("long").alias("start"),
            F.round(score, 6).alias("score"),
        )

    hit_positions = array_compact(
        transform(
            "words", lambda word, position: when(word.isin(list(index)), position)
        )
    )
    with_votes = tokenised.withColumn(
        "votes", sort_array(flatten(transform(hit_positions, get_votes)))
    )
    # Sorting makes equal votes adjacent, so a run of length `needed` means all of the template's postings agree.
    candidates = F.filter(
        "votes", lambda vote, i: vote == get("votes", i + vote["needed"] - 1)
    )
    notices = transform(F.filter(candidates, has_key_phrases), build_notice)
    return with_votes.select(
        "kept.*", size("words").cast("long").alias("n_words"), notices.alias("notices")
    )


def _parse_template(text: str) -> list[tuple[str, bool]]:
    """Tokenise a template into ``(word, is_key)`` pairs, where ``is_key`` marks words inside a key phrase."""
    parts = re.split(
        "[{}]",
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )
    tokens = [
        (word, i % 2 == 1)
        for i, part in enumerate(parts)
        for word in re.findall(WORD, part)
    ]
    if not any(is_key for _, is_key in tokens):
        raise ValueError(f"The template {text!r} has no key phrase in braces.")
    return tokens


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's base template matches (count, positions and labels), all matched labels and a score.

    The score rises from 0 towards 1 with the number of matched words in the best notice, so a possibly coincidental
    two-word match scores lower than half of a long notice.
    """
    template_lengths = constant(
        [len(_parse_template(text)) for _, text in BASE_TEMPLATES + NOTICE_TEMPLATES],
        "array<int>",
    )
    max_matched_words = array_max(
        transform(
            "notices",
            lambda notice: notice["score"] * template_lengths[notice["template"]],
        )
    )
    scanned = scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
    base_notices = F.filter(
        "notices", lambda notice: notice["template"] < len(BASE_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["start"]).alias("first_word"),
        array_max(base_notices["start"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join(sort_array(array_distinct("notices.label")), ",").alias("labels"),
        coalesce(
            1 - HALF_SCORE_WORDS / (max_matched_words + HALF_SCORE_WORDS), lit(0.0)
        ).alias("score"),
    )
