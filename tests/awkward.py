"""Input tables with dirty data and edge cases. All data, including the malformed files, is synthetic."""

import csv
import json
import random
from datetime import datetime

from sheetpress.sources.standard_registry import STANDARD_PROPERTIES
from tests.builders import Inputs, csv_text, day

NUMBERS = (
    "0",
    "-0,4",
    "2,5",
    "3,5",
    "12.5",
    "40",
    "33",
    "-7",
    "100",
    "999,5",
    "1.050",
    "1.150",
    "1.250",
    "999.950",
    "12.345,67 €",
    "1.234.567.890",
    "-1.234",
    "1.200",
    "\t7\u00a0",
    "+5",
    ",5",
    "2,25E+04",
    "1e999",
    "1e-999",
    "inf",
    "1d",
    "0x10",
    "1_000",
    "12,5%",
    "1,2,3",
    "٣",
    " ",
    "E 4",
    "E4",
    "E4\t",
    "T2",
    "R1",
    "n/a",
    "<b>",
    "",
    None,
)
FLAGS = (
    "si",
    "Si",
    "SI",
    "no",
    "NO",
    "Sí",
    "si ",
    "\u00a0no",
    "T1",
    "T2",
    "T4",
    "E8",
    "S1",
    "E8 ",
    "1",
    "nan",
    None,
)
NAMES = (
    "Taller Luna",
    "Taller Lunas",
    "LUNA, Taller",
    'Huerta "Sol", S. Coop.',
    "Huerta Sol S Coop",
    "Red <Brisa> & Cía",
    "{{YEAR}}",
    "Línea\ndoble",
    "---",
    "ñ",
    "Cooperativa del Valle Alto",
    "Cooperativa del Vale Alto",
    "N/A",
    None,
)
IDENTITIES = {
    "NIF": ("PENDIENTE",) * 12
    + tuple(f"X{number:02d}" for number in range(18))
    + (
        "X/01",
        " X01.",
        "x01",
        "_X 100%",
        ".5",
        "???",
        "X" * 300,
        "Ñ'1",
        "#N/A",
        None,
    ),
    "Nombre": NAMES,
    "Idioma": ("cas",) * 6
    + (
        "cas;eus",
        "EUS; cas ;eus",
        "\u00a0gal",
        "ast",
        "oci;en",
        "a/b",
        "..",
        "c:d",
        ";",
        None,
    ),
    "auditoria/balance": ("bal", "BAL", "bal ", "aud", None),
    "Correo electrónico": ("a@example.org", " A@EXAMPLE.ORG ", "no tiene")
    + (None,) * 20,
    "código entidad": ("7", " 7", "X01", " ") + (None,) * 20,
    "Público?": ("No", "NO", "no", "Si", None),
    "Logo": ("logo.png?a=1&b=2", None),
}
EXTRAS = {
    "web": ("own.example.org ", None),
    "logo_1": ("own.png", ""),
    "YEAR": ("1999",),
    "TXT014": ("own label",),
    "alta/baja": ("alta", None),
    "alta_baja": ("baja",),
    "Q1203": ("5",),
    "N/A": ("x",),
    "": ("y",),
    "ind900": NUMBERS,
}
HEADINGS = ("Nor",) * 8 + (
    "SuR",
    "Sur",
    "Alt",
    "AlT",
    "Tes",
    "Nor.1",
    "SuR.2.1",
    "NOR",
    "Nor ",
    ".1",
    "nan",
    None,
)
FILE_NAMES = (
    ("a b entidades.csv",) * 5
    + ("(100%) autonomas.csv",) * 3
    + (
        "_12:30 entidades.csv",
        "x_entidades.csv",
        "x Entidades.csv",
        "x .csv",
    )
)
MALFORMED_TEXTS = (
    None,
    "",
    "\ufeff",
    "\n\r\n",
    "a,b,c,d",
    "a;b;c;d;Nor\n;NIF;;;X1",
    'a,b,c,d,Nor\n,NIF,,,"X1',
    'a,b,c,d,Nor\n,NIF,,,"X""',
    "a,b,c,d,Nor\n,NIF,,,X1,X2",
    "a,b,c,d,Nor",
    'a,b,c,d,Nor,SuR\n""\n \n,NIF,,,"X"1"2,X\\"3\n,Idioma,,,cas\rx\n,Nombre',
    '\ufeff"a",b,c,d,Nor\r\n\r\n,NIF,,,X7\r\n,Idioma,,,cas\r\n,Nombre,,,"a\r\nb"\r\n,web,,,w\r',
)


def build_edge_case_tables(seed: int = 7) -> Inputs:
    rng, inputs = random.Random(seed), Inputs()
    _add_lookups(inputs)
    for sheet_id in range(1, 25):
        rows = _random_sheet(rng)
        year = rng.choice([2021, 2022, 2024, 2025])
        inputs.archived(
            sheet_id,
            rows,
            rng.choice(FILE_NAMES),
            year,
            day(rng.choice([0, 0.25, 1, 2, 200])),
        )
    inputs.rows["landed_sheets"][0] = (99, "empty entidades.csv", 2025, day(0))
    inputs.add("sheet_cells", *rng.sample(inputs.rows["sheet_cells"], 300))
    _add_uploads(inputs, rng)
    _add_listing(inputs, rng)
    for request_id in range(60):
        typed_name = rng.choice((*NAMES, "", "luna taler"))
        pick = rng.choice(["1", "2", "3", "4", "1 ", None])
        request = (
            request_id,
            rng.randrange(27),
            typed_name,
            pick,
            rng.choice([True, False, None]),
            day(request_id % 7),
        )
        inputs.add("name_requests", *[request] * rng.choice([1, 1, 2]))
    for rows in inputs.rows.values():
        rng.shuffle(rows)
    for statement_id in range(120):
        statement = (
            statement_id,
            rng.randrange(45),
            rng.choice([2024, 2025, 2025, 7, None]),
            day(rng.randrange(3)),
        )
        inputs.add("upload_years", *[statement] * rng.choice([1, 1, 2]))
    return inputs


def _random_sheet(rng: random.Random) -> list[list]:
    indicators = {
        row["property"]: FLAGS if row["kind"] == "boolean" else NUMBERS
        for row in STANDARD_PROPERTIES
        if row["kind"] not in ("info", "ignore")
    }
    choices = IDENTITIES | indicators | EXTRAS
    names = [
        name for name in choices if rng.random() < (0.3 if name in EXTRAS else 0.95)
    ]
    names += rng.sample(["q1203", "Nombre", "ind58", "ind27", "web"], 2)
    n_respondents = rng.randint(1, 16)
    return [["Codigo Territorio", *rng.choices(HEADINGS, k=n_respondents)]] + [
        [name, *rng.choices(choices[name], k=n_respondents)] for name in names
    ]


def _add_lookups(inputs: Inputs) -> None:
    inputs.add(
        "territories",
        (3, "Sur", "s.png", None, " w ", None),
        (4, "Nor", None, "c.png", "nan", "n@example.org"),
    )
    for line_no, code in enumerate([None, "Alt", "AlT", "Tes"], start=5):
        inputs.add("territories", (line_no, code, None, None, None, None))
    inputs.add("property_registry", ("ind900", "float", None, None, None))
    inputs.add(
        "message_catalog",
        (100, "TXT001", "\tuno  dos ", "solo", None, " ", "NaN", 'a "b"\r\nc\\ & d'),
        (101, "TXT003", "{{part:name}}", "", None, None, None, None),
        (102, None, *"abcdef"),
        (103, "N/A", *"abcdef"),
    )
    inputs.rows["page_layouts"] = [
        (
            "entidades",
            "{{YEAR}}{{TXT014}} {{Nombre}}|{{web}}|{{alta_baja}}|{{nothing}}{{}} {{{NIF}}} {{a{b}}",
        ),
        ("entidades_EUS", "{{q1203}} é"),
        ("autonomas_OCI", ""),
    ]
    inputs.add(
        "bundle_files",
        (
            "cas.json",
            '{"TXT001": NaN, "TXT002": "NaN", "OLD": "x", "OLD": "y", "G1": 5, "E8": "cas note eight"}',
        ),
        ("en.json", '{"TXT001": "cut off'),
        ("cat.json", json.dumps({"TXT001": None, "TXT002": " é "})),
        ("eus.json", None),
        ("gal.json", '["TXT001"]'),
        ("oci.json", '{"TXT001": "other"}'),
    )


def _add_uploads(inputs: Inputs, rng: random.Random) -> None:
    dialects = ({}, {"lineterminator": "\n"}, {"quoting": csv.QUOTE_ALL})
    texts = [csv_text(_random_sheet(rng), **rng.choice(dialects)) for _ in range(14)]
    files = [(rng.choice(FILE_NAMES), text) for text in texts + texts[:3]]
    files += [(FILE_NAMES[0], text) for text in MALFORMED_TEXTS]
    files += [
        (name, texts[0])
        for name in ("old/a entidades.csv", "a entidades.CSV", "a entidades.csv.bak")
    ]
    for file_id, (name, text) in enumerate(files):
        inputs.add("inbox_files", (file_id, name, day(rng.randrange(-1, 24) / 2), text))
    for run_id in range(16):
        start_day = rng.randrange(10)
        ended_at = rng.choice(
            [
                day(start_day + 0.5),
                day(start_day),
                day(start_day - 1),
                None if start_day > 7 else day(start_day),
            ]
        )
        inputs.add(
            "report_runs",
            (
                run_id,
                datetime(2025, 10, 26, run_id % 2, 30),
                day(start_day),
                ended_at,
                rng.choice(["success", "success", "failed", "running"]),
                rng.choice([None, " , ", "NOR", "nor, SUR", "NO"]),
                rng.choice([None, "", "CAS,EUS "]),
            ),
        )


def _add_listing(inputs: Inputs, rng: random.Random) -> None:
    timestamps = (
        "2024-05-31_08-00-00/",
        "2024-06-01_08-00-00/",
        "2023-01-01_00-00-00/",
    )
    roots = (
        ("",) * 5
        + timestamps
        + tuple(f"historico/{timestamp}" for timestamp in timestamps)
        + ("historico/", "2024-5-31/")
    )
    for _ in range(500):
        file_format = rng.choice(["html", "html", "png", "pdf"])
        subfolder = rng.choice(
            [
                "NOR/CAS",
                "NOR/CAS",
                "SUR/EUS",
                "Nor/c s",
                "static/css",
                "NOR",
                "NOR/CAS/x",
                "/CAS",
            ]
        )
        stem = rng.choice(["X01", "X02", "X.0.3", "PENDIENTE", ""])
        extension = rng.choice([file_format] * 8 + ["png"])
        path = f"{rng.choice(roots)}{file_format}/{subfolder}/{stem}.{extension}"
        inputs.add(
            "output_files",
            (path, rng.choice([0, 10, 20]), day(rng.choice([1, 1, 300]))),
        )
    inputs.add("output_files", ("2024-05-31_09-00-00/png/NOR/CAS/X01.png", 5, day(0)))
