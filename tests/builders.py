"""Builders for small input tables. All names, tax ids and addresses are synthetic."""

import csv
import io
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sheetpress.sources.standard_registry import STANDARD_PROPERTIES
from sheetpress.sources.tables import SCHEMAS
from sheetpress.vocabulary import CATALOG_LANGUAGES

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_MESSAGES = {
    "TXT001": "one two three",
    "TXT002": "four five six",
    "TXT014": "income",
    "TXT025": "up ind97%",
    "TXT026": "down ind97%",
    "TXT052": "sales",
    "TXT060": "promoted by",
    "TXT076": "yes",
    "G1": "no workers",
    "E4": "note <four>",
    "E8": "note eight",
    "T1": "note t1",
    "T2": "note t2",
    "R1": "no profit",
}


def day(offset: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(days=offset)


def respondent(
    nif: str | None,
    name: str | None = "Taller Luna",
    heading: str | None = "Nor",
    **answers,
) -> dict:
    return {"heading": heading, "NIF": nif, "Nombre": name, "Idioma": "cas", **answers}


def sheet_rows(respondents: list[dict]) -> list[list[str | None]]:
    """Transpose respondents into a header row and one row per property, each starting with its name."""
    properties = dict.fromkeys(prop for record in respondents for prop in record)
    return [
        [
            "Codigo Territorio" if prop == "heading" else prop,
            *(record.get(prop) for record in respondents),
        ]
        for prop in properties
    ]


def csv_text(rows: list[list[str | None]], **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(
        ["", name, "", "", *cells] for name, *cells in rows
    )
    return buffer.getvalue()


def sheet_text(*respondents: dict) -> str:
    return csv_text(sheet_rows(list(respondents)))


def write_table(path: Path, table: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        (name, _TYPES[dtype])
        for name, dtype in map(str.split, SCHEMAS[table].split(","))
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


class Inputs:
    """All input tables as lists of rows. Lookup tables are prepopulated, with the territories ``Nor`` and ``SuR``."""

    def __init__(self):
        self.rows = {table: [] for table in SCHEMAS}
        self.rows["property_registry"] = [
            tuple(row.values()) for row in STANDARD_PROPERTIES
        ]
        self.rows["territories"] = [
            (1, "Nor", "a.png", "b.png", "norte.example.org", "norte@example.org"),
            (2, "SuR", None, "N/A", None, None),
        ]
        self.rows["message_catalog"] = [
            (line_no, key, *(f"{lang} {text}" for lang in CATALOG_LANGUAGES))
            for line_no, (key, text) in enumerate(_MESSAGES.items(), start=1)
        ] + [(99, "TXT059", " mil ", "k", "mil", "mila", "mil", None)]
        self.rows["page_layouts"] = [
            ("entidades", "{{Nombre}} {{YEAR}}"),
            ("autonomas", "self {{Nombre}}"),
        ]

    def sheet(
        self, sheet_id: int, *respondents: dict, mode="entidades", year=2025, at=None
    ) -> "Inputs":
        return self.archived(
            sheet_id,
            sheet_rows(list(respondents)),
            f"data {mode}.csv",
            year,
            at or day(sheet_id),
        )

    def archived(
        self, sheet_id: int, rows: list[list], file_name: str, year: int, at: datetime
    ) -> "Inputs":
        self.rows["landed_sheets"].append((sheet_id, file_name, year, at))
        self.rows["sheet_cells"] += [
            (
                sheet_id,
                col_no,
                row_no,
                heading,
                prop,
                cell,
                at + timedelta(hours=row_no % 7),
            )
            for row_no, (prop, *cells) in enumerate(rows[1:], start=1)
            for col_no, (heading, cell) in enumerate(zip(rows[0][1:], cells), start=4)
        ]
        return self

    def add(self, table: str, *rows: tuple) -> "Inputs":
        self.rows[table] += rows
        return self

    def write(self, folder: Path) -> str:
        for table, rows in self.rows.items():
            write_table(folder / f"{table}.parquet", table, rows)
        return str(folder)
