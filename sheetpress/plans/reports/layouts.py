"""Short pages rendered from the templates in ``page_layouts``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sha2, split

from sheetpress.functions.text import placeholder_keys
from sheetpress.operators.pages import (
    PAGE_KEY,
    build_archive_pages,
    deduplicate_page_candidates,
)
from sheetpress.operators.rendering import (
    render_layouts,
    unwritable_pages,
    with_layout,
    write_page_files,
)
from sheetpress.sources.files import list_files, read_files
from sheetpress.sources.store import save_table
from sheetpress.sources.tables import Tables
from sheetpress.workspace import (
    checkpoint_to_shared_folder,
    new_temp_folder,
    run_concurrently,
)


def build_layout_pages(tables: Tables) -> DataFrame:
    """Build the archive's pages with only the answers and messages referenced by a layout."""
    # Layouts are configuration with few keys, so collecting is cheap. Literals are pushed down to the cell scan.
    placeholders = (
        tables["page_layouts"]
        .select(explode(placeholder_keys(col("markup"))).alias("key"))
        .distinct()
    )
    keys = sorted(row.key for row in placeholders.collect())
    catalog = tables["message_catalog"].filter(col("msg_key").isin(keys))
    return build_archive_pages(tables.replacing(message_catalog=catalog), keep=keys)


def layout_page_render(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each page's layout from settings, messages, answers and territory data, in that order of precedence."""
    tables = Tables(spark, data_dir)
    return render_layouts(build_layout_pages(tables), tables).select(
        *PAGE_KEY, "layout_name", "html"
    )


def page_file_tree(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the layout pages as named files under ``html/`` and return the resulting file listing.

    Pages that cannot be written are recorded in the ``set_aside`` table.
    """
    tables, output = Tables(spark, data_dir), output or new_temp_folder(spark, "pages")
    candidates = with_layout(build_layout_pages(tables), tables["page_layouts"]).drop(
        "layout"
    )
    latest_pages = deduplicate_page_candidates(candidates, regenerate=True)
    pages = checkpoint_to_shared_folder(
        render_layouts(latest_pages, tables).select(
            "page_path", "sheet_id", "col_no", "html"
        )
    )
    run_concurrently(
        spark,
        lambda: write_page_files(pages, output),
        lambda: save_table(unwritable_pages(pages), output, "set_aside"),
    )
    return describe_page_files(spark, output)


def describe_page_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the path, territory, language, size and SHA-256 of every page under ``folder/html``."""
    listing = list_files(spark, folder, under="html", depth=2).filter(
        col("path").endswith(".html")
    )
    path_segments = split("path", "/")
    return read_files(listing, folder).select(
        col("path").alias("page_path"),
        path_segments[1].alias("territory"),
        path_segments[2].alias("lang"),
        "size_bytes",
        sha2("content", 256).alias("sha256"),
    )
