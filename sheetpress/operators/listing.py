"""Parse file listings of the report store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, left, length, split, struct, substring_index

WORKING_TREE = ""
HISTORY_PREFIX = "historico/"
FILE_FORMATS = ("html", "png", "pdf")

_STAMP = r"[0-9]{4}-[0-9]{2}-[0-9]{2}_[0-9]{2}-[0-9]{2}-[0-9]{2}"
_PAGE_FILE = rf"\A(?:(?:{HISTORY_PREFIX})?{_STAMP}/)?({'|'.join(FILE_FORMATS)})/(?!static/)[^/]++/[^/]++/[^/]+\.\1\z"


def parse_page_listings(listing: DataFrame) -> DataFrame:
    """Filter the listing to page files and parse ``[ROOT/]FORMAT/TERRITORY/LANGUAGE/STEM.FORMAT`` into columns.

    ``root`` is ``WORKING_TREE`` or a snapshot directory, and ``page_path`` is relative to it.
    """
    path = col("file_path")
    page_path = col("page_path")
    segments = col("piece")
    pages = listing.filter(path.rlike(_PAGE_FILE)).withColumn(
        "page_path", substring_index(path, "/", -4)
    )
    root = left(path, length(path) - length(page_path) - 1)
    return (
        pages.withColumn("piece", split(page_path, "/"))
        .withColumns(
            {
                "root": root,
                "stamp": substring_index(root, "/", -1),
                "file_format": get(segments, 0),
                "territory": get(segments, 1),
                "lang": get(segments, 2),
                "stem": left(
                    get(segments, 3),
                    length(get(segments, 3)) - length(get(segments, 0)) - 1,
                ),
            }
        )
        .drop("piece")
    )


def get_latest_page_files(listing: DataFrame) -> DataFrame:
    """Apply ``parse_page_listings`` to the latest row for each path, breaking ties by largest size."""
    latest = listing.groupBy("file_path").agg(
        F.max(struct("modified_at", "size_bytes")).alias("latest")
    )
    return parse_page_listings(latest.select("file_path", "latest.*"))
