"""Turn questionnaire sheets into typed tables and localised reports."""

import argparse
import importlib
from collections.abc import Sequence
from datetime import datetime, timezone
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sheetpress.operators.matching import get_sheet_candidates
from sheetpress.operators.pages import Selection
from sheetpress.operators.rendering import Design
from sheetpress.plans.intake.archiving import add_to_archive, inbox_as_archive
from sheetpress.plans.intake.export import sheet_export
from sheetpress.plans.intake.landing import ingest_sheets, store_records
from sheetpress.plans.intake.repair import repair_sheets
from sheetpress.plans.published.takedown import take_down
from sheetpress.plans.published.working_tree import export_worklist
from sheetpress.plans.reports.bundles import build_bundles, find_bundle_drift
from sheetpress.plans.runs.archive import (
    missing_report_run,
    selected_report_run,
    process_single_name_request,
    process_name_requests,
)
from sheetpress.plans.runs.daily import DailyRun, run_daily_reports
from sheetpress.plans.runs.own_layouts import (
    build_full_report_layout,
    publish_in_layouts,
)
from sheetpress.plans.runs.replay import snapshot_publish
from sheetpress.plans.runs.sync import sync_working_tree
from sheetpress.plans.warehouse.nightly import nightly_refresh
from sheetpress.plans.warehouse.registers import (
    REGISTER,
    build_register,
    merge_into_register,
    refresh_current_respondents,
)
from sheetpress.plans.warehouse.response_mart import warehouse_models_build
from sheetpress.session import build_session
from sheetpress.sources.files import list_files
from sheetpress.sources.inbox import decoded, list_inbox, read_inbox
from sheetpress.sources.lookup_files import read_catalog, read_territories
from sheetpress.sources.standard_registry import standard_registry
from sheetpress.sources.store import TableStore
from sheetpress.sources.tables import SCHEMAS, Tables
from sheetpress.streaming import cells, requests, totals, uploads
from sheetpress.streaming.archive import update_archive
from sheetpress.streaming.drop_folder import process_drop_folder
from sheetpress.streaming.feeds import stream_inbox, read_table_stream
from sheetpress.vocabulary import MODES
from sheetpress.workspace import checkpoint_to_shared_folder

Options = argparse.Namespace

_OPTIONS = {
    "--data": {"help": "folder of the input tables"},
    "--inbox": {"help": "folder of uploaded CSV sheets"},
    "--output": {"help": "folder to write to"},
    "--year": {"type": int, "help": "the year that the sheets are about"},
    "--territory-file": {"help": "CSV file to use instead of the table territories"},
    "--catalog-file": {"help": "CSV file to use instead of the table message_catalog"},
    "--bundles": {"help": "folder of the JSON language bundles"},
    "--territories": {
        "default": "",
        "help": "allow-list such as 'NOR, SUR' (default: all)",
    },
    "--languages": {
        "default": "",
        "help": "allow-list such as 'CAS, EUS' (default: all)",
    },
    "--layouts": {
        "type": Path,
        "help": "local folder of report layouts such as entidades.html or entidades_EUS.html",
    },
    "--layout-folder": {
        "help": "shared folder of layouts like those that the command layout prints"
    },
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a setting for the layouts",
    },
    "--partner-logo": {"help": "address of the partner's logo in the footer"},
    "--sheet": {"help": "the file name of the only sheet to search (default: all)"},
    "--regenerate": {"action": "store_true", "help": "also redo what exists already"},
    "--keep-existing": {
        "action": "store_true",
        "help": "skip pages that an earlier snapshot holds",
    },
    "--only-new": {
        "action": "store_true",
        "help": "skip sheets that an earlier snapshot holds",
    },
    "--logical-at": {
        "type": datetime.fromisoformat,
        "help": "the time that names the run (default: now)",
    },
    "--name": {"help": "a respondent's name, loosely typed"},
    "--pick": {"help": "1, 2 or 3: the offered name to take if none is sure"},
    "--nif": {"help": "only this tax id"},
    "--years": {
        "type": int,
        "nargs": "+",
        "default": (),
        "help": "the years to refresh",
    },
    "--full-refresh": {"action": "store_true", "help": "rebuild everything"},
    "--select": {
        "nargs": "+",
        "default": (),
        "help": "the models to build (default: all)",
    },
    "--feed": {"help": "folder in which the Parquet files of the stream appear"},
    "--statements": {
        "help": "folder in which the Parquet files of upload_years appear"
    },
    "--tree": {
        "help": "report store to list, instead of trusting the table output_files"
    },
    "--save": {
        "help": "new folder for the result as Parquet (default: print the first rows)"
    },
    "job": {
        "choices": [
            "reports",
            "uploads",
            "totals",
            "cells",
            "records",
            "intake",
            "requests",
            "archive",
        ]
    },
    "mode": {"choices": MODES},
    "query": {
        "help": "a function of sheetpress.plans, such as analytics.totals.territory_totals"
    },
}
_LOOKUP_OPTIONS = ("--data", "--territory-file", "--catalog-file")
_SELECTION_OPTIONS = ("--territories", "--languages")
_PAGE_OPTIONS = (*_SELECTION_OPTIONS, "--layouts", "--partner-logo")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data quality check failed."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        dict(setting.split("=", 1) for setting in options.conf)
    )
    return options.command(spark, options) or 0


def daily(spark: SparkSession, options: Options) -> None:
    """Publish the inbox's sheets and their report pages as a timestamped snapshot."""
    run = DailyRun(
        options.inbox,
        options.output,
        options.year,
        _build_selection(options),
        regenerate=not options.keep_existing,
        only_new=options.only_new,
        logical_at=options.logical_at or datetime.now(timezone.utc),
        design=_load_design(options),
    )
    print(f"{run_daily_reports(_tables(spark, options), run).count()} pages")


def drop(spark: SparkSession, options: Options) -> None:
    """Update the pages from sheets added or modified in the drop folder since the last run."""
    tables = _tables(spark, options)
    process_drop_folder(
        tables,
        options.inbox,
        options.output,
        options.year,
        _build_selection(options),
        _load_design(options),
    )


def publish(spark: SparkSession, options: Options) -> None:
    """Render the inbox's report pages with custom layouts."""
    settings = {"YEAR": str(options.year), "PARTNER_LOGO": options.partner_logo or ""}
    settings |= dict(setting.split("=", 1) for setting in options.set)
    pages = publish_in_layouts(
        _tables(spark, options),
        options.inbox,
        options.layout_folder,
        options.output,
        settings,
        _build_selection(options),
    )
    print(f"{pages.count()} pages")


def layout(spark: SparkSession, options: Options) -> None:
    """Print a mode's full report layout, to customise for the publish command."""
    print(build_full_report_layout(options.mode), end="")


def one(spark: SparkSession, options: Options) -> None:
    """Generate the pages for one respondent, matched by name in the inbox's sheets."""
    sheets = _read_uploads(spark, options)
    if options.sheet and sheets.isEmpty():
        raise SystemExit(f"The inbox has no sheet named {options.sheet}.")
    empty_listing = spark.createDataFrame([], SCHEMAS["output_files"])
    tables = inbox_as_archive(
        _tables(spark, options).replacing(
            inbox_files=sheets, output_files=empty_listing
        ),
        options.year,
    )
    result = process_single_name_request(
        tables,
        options.name,
        options.output,
        options.pick,
        options.regenerate,
        _build_selection(options),
        _load_design(options),
    )
    (
        TableStore(spark, options.output).read("review") if result.isEmpty() else result
    ).show(truncate=False)


def named(spark: SparkSession, options: Options) -> None:
    """Process the individual report requests in the name_requests table."""
    tables = _tables(spark, options)
    pages = process_name_requests(
        tables,
        tables["name_requests"],
        options.output,
        _build_selection(options),
        _load_design(options),
    )
    print(f"{pages.count()} pages")


def missing(spark: SparkSession, options: Options) -> None:
    """Backfill the archive's missing pages."""
    pages = missing_report_run(
        spark,
        options.data,
        options.output,
        _build_selection(options),
        _load_design(options),
    )
    print(f"{pages.count()} pages")


def selected(spark: SparkSession, options: Options) -> None:
    """Regenerate the archive's pages for the selected territories and languages."""
    pages = selected_report_run(
        spark,
        options.data,
        options.output,
        _build_selection(options),
        _load_design(options),
    )
    print(f"{pages.count()} pages")


def sync(spark: SparkSession, options: Options) -> None:
    """Regenerate stale pages in the working tree, queue their images and PDFs, and retire orphaned files."""
    store = sync_working_tree(
        _tables(spark, options), options.output, _load_design(options)
    )
    store.read("outdated").groupBy("file_format", "reason").count().show()


def takedown(spark: SparkSession, options: Options) -> None:
    """List the published files of respondents who opted out, and list the remaining files separately."""
    tables = _tables(spark, options)
    if options.inbox:
        tables = tables.replacing(inbox_files=_read_uploads(spark, options))
    print(
        f"{take_down(tables, options.output).read('takedowns').count()} files to withdraw"
    )


def repair(spark: SparkSession, options: Options) -> None:
    """Write corrected copies of the inbox's sheets that have a mistyped territory or property name."""
    store = repair_sheets(
        _tables(spark, options).replacing(inbox_files=_read_uploads(spark, options)),
        options.output,
    )
    store.read("doubtful_fields").groupBy("sort", "status").count().show()


def replay(spark: SparkSession, options: Options) -> None:
    """Backfill missing snapshots for the successful runs in the log."""
    snapshot_publish(spark, options.data, options.output).filter(
        col("is_current")
    ).show()


def export(spark: SparkSession, options: Options) -> None:
    """List the pages that need an image or a PDF."""
    worklist = export_worklist(
        spark,
        options.data,
        options.output,
        _build_selection(options),
        options.nif,
        options.regenerate,
    )
    print(f"{worklist.count()} pages")


def ingest(spark: SparkSession, options: Options) -> None:
    """Ingest the inbox's new sheets into one long-format table of cleaned cells."""
    ingest_sheets(spark, options.inbox, options.output)


def archive(spark: SparkSession, options: Options) -> None:
    """Add the inbox's new sheets to an archive."""
    add_to_archive(_read_uploads(spark, options), options.output, options.year)


def sheets(spark: SparkSession, options: Options) -> None:
    """Export the archive's current respondents as CSV sheets for correction and re-upload."""
    print(f"{sheet_export(spark, options.data, options.output).count()} sheets")


def records(spark: SparkSession, options: Options) -> None:
    """Store one complete record per archived respondent."""
    store_records(_tables(spark, options), options.output)


def bundles(spark: SparkSession, options: Options) -> None:
    """Write the message catalog as one JSON file per language."""
    languages = options.languages.lower().replace(",", " ").split()
    build_bundles(
        _tables(spark, options)["message_catalog"], options.bundles, languages
    )


def drift(spark: SparkSession, options: Options) -> None:
    """Report drift between the JSON bundles and the message catalog."""
    _save_or_show(
        find_bundle_drift(_tables(spark, options)["message_catalog"], options.bundles),
        options,
    )


def nightly(spark: SparkSession, options: Options) -> int:
    """Rebuild and test the tables of typed answers and respondents."""
    return _checks_exit_code(nightly_refresh(spark, options.data, options.output))


def models(spark: SparkSession, options: Options) -> int:
    """Build and test the response-rate models."""
    return _checks_exit_code(
        warehouse_models_build(spark, options.data, options.output, options.select)
    )


def refresh(spark: SparkSession, options: Options) -> None:
    """Refresh the current respondents table for the given years, or in full."""
    refresh_current_respondents(
        _tables(spark, options), options.output, options.years, options.full_refresh
    )


def register(spark: SparkSession, options: Options) -> None:
    """Merge the uploads into the tax id register, building it from the archive first if needed."""
    tables = _tables(spark, options)
    if options.full_refresh or REGISTER not in TableStore(spark, options.output):
        build_register(tables, options.output)
    merge_into_register(tables, options.output).groupBy("action").count().show()


def stream(spark: SparkSession, options: Options) -> None:
    """Incrementally process the feed files or inbox CSV files that arrived since the last run."""
    tables = _tables(spark, options)
    output = options.output

    def read_feed(table: str) -> DataFrame:
        if options.inbox and table == "inbox_files":
            return stream_inbox(spark, options.inbox, f"{output}/feed")
        if not options.feed:
            raise SystemExit(f"This stream needs --feed, a folder of {table} files.")
        return read_table_stream(spark, options.feed, table)

    jobs = {
        "reports": lambda: uploads.update_reports(
            read_feed("inbox_files"),
            tables,
            output,
            options.year,
            _build_selection(options),
            _load_design(options),
        ),
        "uploads": lambda: uploads.ingest_uploads(read_feed("inbox_files"), output),
        "totals": lambda: totals.update_territory_totals(
            read_feed("inbox_files"), tables, output
        ),
        "cells": lambda: cells.land_cells(read_feed("sheet_cells"), output),
        "records": lambda: cells.assemble_respondents(
            read_feed("sheet_cells"), tables["property_registry"], output
        ),
        "intake": lambda: cells.update_intake_metrics(
            read_feed("sheet_cells"), tables["property_registry"], output
        ),
        "requests": lambda: requests.resolve_request_stream(
            read_feed("name_requests"), get_sheet_candidates(tables), output
        ),
        "archive": lambda: update_archive(
            read_feed("inbox_files"),
            read_table_stream(spark, options.statements, "upload_years"),
            tables,
            output,
        ),
    }
    if options.job == "archive" and not options.statements:
        raise SystemExit("The archive stream needs --statements.")
    if options.job == "reports" and options.year is None:
        raise SystemExit("The reports stream needs --year.")
    jobs[options.job]()


def superseded(spark: SparkSession, options: Options) -> None:
    """List the table folders under an output folder that are no longer in use."""
    for folder in TableStore(spark, options.output).superseded_folders():
        print(f"{options.output}/{folder}")


def query(spark: SparkSession, options: Options) -> None:
    """Run a query from sheetpress.plans on the input tables."""
    module, _, function = options.query.rpartition(".")
    _save_or_show(
        getattr(importlib.import_module(f"sheetpress.plans.{module}"), function)(
            spark, options.data
        ),
        options,
    )


# Maps each command to its required options and its other arguments.
_COMMANDS = {
    daily: (
        ("--inbox", "--output", "--year"),
        (
            *_LOOKUP_OPTIONS,
            *_PAGE_OPTIONS,
            "--keep-existing",
            "--only-new",
            "--logical-at",
        ),
    ),
    drop: (("--inbox", "--output", "--year"), (*_LOOKUP_OPTIONS, *_PAGE_OPTIONS)),
    publish: (
        ("--inbox", "--layout-folder", "--output", "--year"),
        (*_LOOKUP_OPTIONS, *_SELECTION_OPTIONS, "--partner-logo", "--set"),
    ),
    layout: ((), ("mode",)),
    one: (
        ("--inbox", "--output", "--year", "--name"),
        (*_LOOKUP_OPTIONS, *_PAGE_OPTIONS, "--sheet", "--pick", "--regenerate"),
    ),
    named: (("--data", "--output"), _PAGE_OPTIONS),
    missing: (("--data", "--output"), _PAGE_OPTIONS),
    selected: (("--data", "--output"), _PAGE_OPTIONS),
    sync: (("--data", "--output"), ("--tree", "--layouts", "--partner-logo")),
    takedown: (("--data", "--output"), ("--tree", "--inbox")),
    repair: (("--inbox", "--output"), ("--data", "--territory-file")),
    replay: (("--data", "--output"), ()),
    export: (("--data", "--output"), (*_SELECTION_OPTIONS, "--nif", "--regenerate")),
    ingest: (("--inbox", "--output"), ()),
    archive: (("--inbox", "--output", "--year"), ()),
    sheets: (("--data", "--output"), ()),
    records: (("--data", "--output"), ("--territory-file",)),
    bundles: (("--bundles",), ("--data", "--catalog-file", "--languages")),
    drift: (("--bundles",), ("--data", "--catalog-file", "--save")),
    nightly: (("--data", "--output"), ()),
    models: (("--data", "--output"), ("--select",)),
    refresh: (("--data", "--output"), ("--years", "--full-refresh")),
    register: (("--data", "--output"), ("--full-refresh",)),
    stream: (
        ("--output",),
        (
            "job",
            "--feed",
            "--inbox",
            "--statements",
            "--year",
            *_LOOKUP_OPTIONS,
            *_PAGE_OPTIONS,
        ),
    ),
    superseded: (("--output",), ()),
    query: (("--data",), ("query", "--save")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sheetpress", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    parser.set_defaults(territory_file=None, catalog_file=None, sheet=None, tree=None)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (required_options, other_options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in required_options:
            subparser.add_argument(option, required=True, **_OPTIONS[option])
        for option in other_options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _tables(spark: SparkSession, options: Options) -> Tables:
    overrides = {} if options.data else {"property_registry": standard_registry(spark)}
    if options.territory_file:
        overrides["territories"] = read_territories(spark, options.territory_file)
    if options.catalog_file:
        overrides["message_catalog"] = read_catalog(spark, options.catalog_file)
    if options.tree:
        overrides["output_files"] = list_files(
            spark, options.tree, depth=None
        ).withColumnRenamed("path", "file_path")
    return Tables(spark, options.data, **overrides)


def _read_uploads(spark: SparkSession, options: Options) -> DataFrame:
    inbox_files = list_inbox(spark, options.inbox)
    if options.sheet:
        inbox_files = inbox_files.filter(col("file_name") == options.sheet)
    return checkpoint_to_shared_folder(decoded(read_inbox(inbox_files, options.inbox)))


def _load_design(options: Options) -> Design:
    files = (
        [path for path in options.layouts.iterdir() if path.suffix == ".html"]
        if options.layouts
        else []
    )
    return Design(
        {path.stem: path.read_text(encoding="utf-8") for path in files},
        options.partner_logo,
    )


def _build_selection(options: Options) -> Selection:
    return Selection(options.territories, options.languages)


def _save_or_show(result: DataFrame, options: Options) -> None:
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show(truncate=60)


def _checks_exit_code(checks: DataFrame) -> int:
    checks.show(truncate=False)
    return 0 if checks.filter(~col("passed")).isEmpty() else 1
