import csv

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from sheetpress.operators.sheets import (
    unpivot_records,
    explode_sheet_records,
    parse_sheets,
    unpivot_sheets,
)
from sheetpress.sources.tables import SCHEMAS
from tests.builders import csv_text, day
from tests.support import collect_sorted_rows

field = st.text('ab,"\n\\ ;ñ😀', max_size=5) | st.just("a\r\nb")
grid_strategy = st.integers(2, 5).flatmap(
    lambda width: st.lists(st.lists(field, min_size=width, max_size=width), min_size=1)
)


def uploads(spark, texts):
    rows = [
        (file_id, "a entidades.csv", day(0), text) for file_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMAS["inbox_files"])


@settings(max_examples=8, deadline=None, database=None)
@given(
    st.lists(grid_strategy, min_size=8, max_size=8),
    st.sampled_from(["\n", "\r\n"]),
    st.booleans(),
)
def test_csv_round_trip_preserves_every_cell(spark, grids, line_terminator, quote_all):
    quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
    texts = [
        csv_text(rows, lineterminator=line_terminator, quoting=quoting)
        for rows in grids
    ]
    cells_df = unpivot_records(explode_sheet_records(uploads(spark, texts)))
    assert collect_sorted_rows(
        cells_df, "file_id", "row_no", "col_no", "heading", "property", "cell"
    ) == [
        (file_id, row_no, col_idx + 3, rows[0][col_idx], row[0], row[col_idx])
        for file_id, rows in enumerate(grids)
        for row_no, row in enumerate(rows)
        for col_idx in range(1, len(row))
    ]


def test_malformed_sheets_report_parse_error(spark):
    # Synthetic files, deliberately malformed.
    cases = {
        None: "no_text",
        "": "short_header",
        "a;b;c;d;Nor": "short_header",
        'a,b,c,d,Nor\n,NIF,,,"X""': "unclosed_quote",
        "a,b,c,d,Nor\n,NIF,,,X,": "long_record",
        'a,b,c,d,\n,NIF,,,"X,"Y"\n,short': None,
    }
    assert collect_sorted_rows(
        parse_sheets(uploads(spark, cases)), "file_id", "problem"
    ) == list(enumerate(cases.values()))


def test_wide_sheet_with_long_cell_is_distributed_across_all_partitions(
    spark, many_partitions
):
    width, long_cell = 25_000, 'say "hi",\n' * 20_000
    text = csv_text(
        [
            ["code", *["Nor"] * width],
            ["q", *["1,5"] * width],
            ["note", *[""] * (width - 1), long_cell],
        ]
    )
    cells_df = unpivot_sheets(uploads(spark, [text]))
    assert collect_sorted_rows(
        cells_df.groupBy("cell").agg(count("*"), F.max("col_no"))
    ) == [
        (None, width - 1, width + 2),
        ("1,5", width, width + 3),
        (long_cell, 1, width + 3),
    ]
    assert cells_df.select(spark_partition_id()).distinct().count() == 8
