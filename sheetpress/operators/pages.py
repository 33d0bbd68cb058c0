"""Build pages from respondents: explode languages, assign paths, apply allow-lists and deduplicate by path."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, explode, transform, upper

from sheetpress.functions.expressions import let
from sheetpress.functions.paths import is_allowed, page_path
from sheetpress.operators.lookups import with_messages
from sheetpress.operators.respondents import (
    AnswerFilter,
    deduplicate_by_key,
    filter_sheets,
    valid_respondents,
)
from sheetpress.sources.tables import Tables

PAGE_KEY = ("sheet_id", "col_no", "lang")


@dataclass(frozen=True)
class Selection:
    """Comma-separated allow-lists of upper-case codes, such as ``"NOR, SUR"``. An empty list allows all."""

    territories: str = ""
    languages: str = ""

    def apply(self, pages: DataFrame) -> DataFrame:
        """Keep the rows whose ``territory`` and ``lang`` are both allowed."""
        for column, allow_list in (
            ("territory", self.territories),
            ("lang", self.languages),
        ):
            if allow_list:
                pages = pages.filter(is_allowed(col(column), allow_list))
        return pages


def explode_languages(respondents: DataFrame) -> DataFrame:
    """Return one row per respondent and ``lang``, with its ``page_path``."""
    pages = respondents.withColumn("lang", explode("languages")).drop("languages")
    return pages.withColumn(
        "page_path", page_path(col("territory"), col("lang"), col("nif"))
    )


def build_page_candidates(respondents: DataFrame) -> DataFrame:
    """Return one row per respondent and path. If languages map to the same upper-case directory, keep the first."""
    languages = col("languages")
    distinct_languages = let(
        transform(languages, lambda lang: upper(lang)),
        lambda folders: F.filter(
            languages, lambda _, i: array_position(folders, folders[i]) == i + 1
        ),
    )
    return explode_languages(respondents.withColumn("languages", distinct_languages))


def deduplicate_page_candidates(candidates: DataFrame, regenerate: bool) -> DataFrame:
    """Keep one candidate per path: the last to arrive if ``regenerate`` is set, otherwise the first."""
    return deduplicate_by_key(candidates, ["page_path"], last=regenerate)


def listed_paths(listing: DataFrame) -> DataFrame:
    """Return each distinct ``page_path`` listed in the report store's working tree."""
    path = col("file_path")
    return (
        listing.filter(path.startswith("html/"))
        .select(path.alias("page_path"))
        .distinct()
    )


def exclude_listed_pages(pages: DataFrame, listing: DataFrame) -> DataFrame:
    """Drop the pages whose path matches a ``file_path`` in the listing. Size, age and content are not compared."""
    return pages.join(listed_paths(listing), "page_path", "left_anti")


def build_archive_pages(
    tables: Tables,
    keep: AnswerFilter = (),
    typed: bool = False,
    mode: str | None = None,
) -> DataFrame:
    """Return one row per valid archived respondent and language with its ``messages``, optionally filtered by mode."""
    if mode is not None:
        tables = filter_sheets(tables, col("mode") == mode)
    return with_messages(
        explode_languages(valid_respondents(tables, keep, typed)),
        tables["message_catalog"],
    )
