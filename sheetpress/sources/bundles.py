"""Language bundles: one flat JSON object of messages per language, in ``<lang>.json``."""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_json

from sheetpress.functions.text import concat_text
from sheetpress.sources.files import Batches, read_settings, write_files


def write_bundles(bundles: DataFrame, folder: str) -> None:
    """Overwrite each ``lang``'s bundle with its ``messages`` map. Blank messages are written as JSON nulls."""
    content = coalesce(to_json("messages", {"pretty": "true"}), lit("{}"))
    write_files(
        bundles.select(
            concat_text(col("lang"), ".json").alias("path"), content.alias("content")
        ),
        folder,
    )


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``lang`` and ``msg_key``. A file that is not a single valid JSON object yields no rows."""
    return read_settings(spark, folder, ".json").mapInArrow(
        _parse_bundle_batches, "lang string, msg_key string, message string"
    )


def _parse_bundle_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    # from_json would accept trailing text, and could not distinguish an unquoted NaN from the string "NaN".
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].to_pylist()
        ):
            bundle = _parse_bundle(content)
            yield pa.record_batch(
                {
                    "lang": pa.array(
                        [path.removesuffix(".json")] * len(bundle), pa.string()
                    ),
                    "msg_key": pa.array(
                        [_sanitize_text(key) for key in bundle], pa.string()
                    ),
                    "message": pa.array(
                        [_sanitize_text(value) for value in bundle.values()],
                        pa.string(),
                    ),
                }
            )


def _parse_bundle(content: bytes) -> dict:
    try:
        bundle = json.loads(
            content.decode(), parse_constant={"NaN": None}.__getitem__, parse_int=float
        )
    except (ValueError, KeyError, RecursionError):
        return {}
    return bundle if isinstance(bundle, dict) else {}


def _sanitize_text(value: object) -> str | None:
    """Replace lone surrogates, which JSON allows but UTF-8 cannot encode. Return None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None
