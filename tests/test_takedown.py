"""Test consent takedowns: which respondents are blocked, which opt-out applies, and which files stay public."""

import pytest

from sheetpress.operators import skew
from sheetpress.plans.published.takedown import consent_takedown_run, take_down
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import Tables
from tests.builders import Inputs, day, respondent, sheet_text
from tests.support import collect_sorted_rows

ARCHIVE_DIR = "historico/2024-05-31_08-00-00"


def respondent_with_visibility(nif, visibility, **kwargs):
    return respondent(nif, **{"Público?": visibility}, **kwargs)


@pytest.fixture
def inputs():
    return (
        Inputs()
        .sheet(
            1,
            respondent_with_visibility("A", "no"),
            respondent_with_visibility("B", "no"),
            respondent_with_visibility("C", "no", heading="Zzz"),
            year=2024,
        )
        .sheet(
            2,
            respondent_with_visibility("A", "si"),
            respondent_with_visibility("B", "\xa0SÍ"),
            respondent_with_visibility("D", "si"),
            respondent_with_visibility("E", "no"),
        )
        .sheet(
            3,
            respondent_with_visibility("A", "si"),
            respondent_with_visibility("A/", " No\t"),
            respondent_with_visibility("A", "no"),
            respondent_with_visibility("A", "maybe"),
        )
        .add(
            "inbox_files",
            (
                1,
                "a autonomas.csv",
                day(2),
                sheet_text(
                    respondent_with_visibility("D", "no"),
                    respondent_with_visibility("D", None),
                ),
            ),
        )
        .add(
            "output_files",
            *((f"html/NOR/CAS/{stem}.html", 9, day(1)) for stem in "AaBCD"),
            ("html/NOR/CAS/A.html", 9, day(3)),
            (f"{ARCHIVE_DIR}/pdf/SUR/EUS/A.pdf", 9, day(0)),
            ("html/static/css/A.html", 9, day(0)),
        )
    )


@pytest.mark.parametrize(
    "lookup_bytes", [skew.MAX_LOOKUP_BYTES, 0], ids=["broadcast", "salted"]
)
def test_first_opt_out_after_latest_consent_blocks_file_stem(
    spark, inputs, tmp_path, monkeypatch, lookup_bytes
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_BYTES", lookup_bytes)
    assert collect_sorted_rows(
        consent_takedown_run(spark, inputs.write(tmp_path), f"{tmp_path}/out")
    ) == [
        (
            f"{ARCHIVE_DIR}/pdf/SUR/EUS/A.pdf",
            ARCHIVE_DIR,
            "archive",
            3,
            5,
            day(3),
            False,
        ),
        ("html/NOR/CAS/A.html", "", "archive", 3, 5, day(3), True),
        ("html/NOR/CAS/D.html", "", "inbox", 1, 4, day(2), False),
    ]
    store = TableStore(spark, f"{tmp_path}/out")
    assert collect_sorted_rows(store.read("blocked_stems"), "stem") == [
        ("A",),
        ("D",),
        ("E",),
    ]
    assert collect_sorted_rows(store.read("public_listing"), "stem") == [
        ("B",),
        ("C",),
        ("a",),
    ]
    assert collect_sorted_rows(
        store.read("takedowns", root=[ARCHIVE_DIR.upper()]), "file_format"
    ) == [("pdf",)]


def test_later_consent_restores_files_atomically(spark, inputs, tmp_path, monkeypatch):
    output_dir = f"{tmp_path}/out"
    original_replace = TableStore.replace

    def fail_on_public_listing(store, name, *args):
        if name == "public_listing":
            raise OSError("stopped halfway")
        original_replace(store, name, *args)

    def read_stems():
        dfs = (
            TableStore(spark, output_dir).read(name)
            for name in ("blocked_stems", "takedowns", "public_listing")
        )
        return [
            "".join(stem for stem, in collect_sorted_rows(df, "stem")) for df in dfs
        ]

    take_down(Tables(spark, inputs.write(tmp_path / "before")), output_dir)
    updated_tables = Tables(
        spark,
        inputs.sheet(4, respondent_with_visibility("A", "sí")).write(
            tmp_path / "after"
        ),
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="halfway"):
        patch.setattr(TableStore, "replace", fail_on_public_listing)
        take_down(updated_tables, output_dir)
    assert read_stems() == ["ADE", "AAD", "BCa"]
    take_down(updated_tables, output_dir)
    assert read_stems() == ["DE", "D", "AABCa"]
