"""Small test corpora. All texts, including the toxic and low-quality ones, are synthetic."""

import os
import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "tra", "vé", "on", "ir", "ßa", "pe", "du"]
INSULTS = ["grobnik", "snarfle", "dunderpate", "blighter"]
# Column names that collide with the operators' own columns.
CONFLICTING_COLUMNS = [
    "score",
    "size",
    "kept",
    "key",
    "row",
    "group",
    "label",
    "ids",
    "shard",
    "slot",
    "sections",
    "words",
    "n_words",
    "start",
    "end",
    "count",
    "component",
    "row_key",
    "row_no",
    "name",
    "place",
    "range",
    "toxic",
    "n_tokens",
    "spans",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, separated by spaces or newlines."""
    rng, sentences = random.Random(seed), []
    while n_words > 0:
        length = min(n_words, rng.randint(5, 18))
        words = [
            "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + "." + rng.choice("  \n"))
        n_words -= length
    return "".join(sentences).rstrip()


def replace_random_words(
    text: str, seed: int, fraction: float, replacements: list[str] | None = None
) -> str:
    """Replace the given fraction of the text's words at random."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), max(1, round(fraction * len(words)))):
        words[index] = (
            rng.choice(replacements)
            if replacements
            else "".join(rng.choices(SYLLABLES, k=5))
        )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "\n\nTwo  words\n",
    "no break spaces \u0085 stay\x1c inside\x00 words 　  x",
    "ÉCOLE école 漢字かな 🙂🙂 ▁ ▁▁x � é \U0010fffd",
    "<s> </s> <unk> <0x41> <|endoftext|>. it's  ,don't\r\n" + " " * 40 + "x  ",
    "x" * 70_000,
    "again and " * 500,
    generate_text(1, 90_000),
]
# The edge-case texts, plus duplicate rows, an id with two texts, null ids, and the minimum and maximum int64 ids.
EDGE_CASE_ROWS = [
    *((9000 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    *[(9100, generate_text(2, 60))] * 3,
    (9101, generate_text(3, 40)),
    (9101, generate_text(4, 50)),
    (None, generate_text(5, 30)),
    (None, generate_text(5, 30)),
    (None, None),
    (-(2**63), generate_text(6, 25)),
    (2**63 - 1, generate_text(7, 25)),
]


def documents(rows: Iterable[tuple]) -> pa.Table:
    """Build a table from (id, text[, source]) rows, adding the other corpus columns and ``CONFLICTING_COLUMNS``."""
    rows = [(*row, "web")[:3] for row in rows]
    return pa.table(
        {
            "doc_id": pa.array([row[0] for row in rows], pa.int64()),
            "text": pa.array([row[1] for row in rows], pa.string()),
            "lang": pa.nulls(len(rows), pa.string()),
            "source": pa.array([row[2] for row in rows], pa.string()),
            "n_chars": pa.nulls(len(rows), pa.int64()),
            **{name: pa.repeat("clash", len(rows)) for name in CONFLICTING_COLUMNS},
        }
    )


def labels(rows: Iterable[tuple]) -> pa.Table:
    """Build a labels table from (id, quality, toxic) rows."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_corpus(
    folder: Path, rows: Iterable[tuple], label_rows: Iterable[tuple] = ()
) -> str:
    """Write the corpus tables, splitting the documents round-robin across three files, and return the folder."""
    rows = list(rows)
    (folder / "documents.parquet").mkdir(parents=True)
    for part in range(3):
        pq.write_table(
            documents(rows[part::3]), folder / "documents.parquet" / f"{part}.parquet"
        )
    pq.write_table(labels(label_rows), folder / "labels.parquet")
    return str(folder)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
