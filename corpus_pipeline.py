"""Pipeline that filters, deduplicates, mixes and tokenizes raw documents into training token ids.

Each stage consumes the full output of the previous one. Outputs are checkpointed to Parquet and read back, so losing
an executor recomputes at most part of one stage, and every stage can be inspected afterwards.

The stages select ``DOCUMENT_COLUMNS`` and drop all other columns. Mixing appends each row's position in the sampled
order, and encoding preserves it. Texts are processed in full regardless of length, and empty input gives empty output.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, lit, sha2, xxhash64

from sheetpress.llm.mixing import (
    POSITION_COLUMNS,
    DEFAULT_MIX_CONFIG,
    mix_sources,
    build_mixed_documents,
)
from sheetpress.llm.near_duplicates import MinHash, drop_near_duplicates
from sheetpress.llm.pieces import encode_pieces
from sheetpress.llm.quality import fit_line_model, score_quality
from sheetpress.llm.toxicity import fit_toxicity, is_held_out, score_toxicity
from sheetpress.session import build_session
from sheetpress.sources.store import open_store

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows with a toxicity score below 0.5.

    Null and empty texts carry no toxicity signal, and duplicate rows get the same result.
    """
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = fit_toxicity(docs, labels.filter(~is_held_out(col("doc_id"))))
    scored = score_toxicity(docs, model, keep=DOCUMENT_COLUMNS)
    return scored.filter(col("score") < 0.5).select(*DOCUMENT_COLUMNS)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the base quality rules and are classified as mostly content.

    Null and empty texts are dropped, and duplicate rows get the same result.
    """
    model = fit_line_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return (
        score_quality(docs, model, keep=DOCUMENT_COLUMNS)
        .filter(col("kept"))
        .select(*DOCUMENT_COLUMNS)
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their five-word shingles, keeping the smallest id in each cluster.

    Each id appears at most once in the output. Rows with a null id or no words are not clustered and are kept.
    """
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), MinHash(shingle_words=5, min_percent=80)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target size. A document is included twice, once, partially or not at all.

    Each output row is a contiguous segment of a document in one block, located by ``shard``, ``slot`` and ``offset``.
    Null is treated as a separate source, texts with no words are dropped, and duplicate rows count as distinct documents.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    mixed = build_mixed_documents(docs, mix_sources(docs, DEFAULT_MIX_CONFIG))
    return mixed.withColumn("n_chars", length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into packed SentencePiece ``ids``, with a token count and hashes of the ids and decoded text.

    Null text is treated as empty, and duplicate rows are preserved. The model is loaded from ``TOKENIZER_DIR``.
    """
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    position_cols = [name for name in POSITION_COLUMNS if name in docs.columns]
    return encode_pieces(
        docs, model_file, keep=("doc_id", "source", *position_cols), round_trip=True
    ).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "source",
        *position_cols,
        "ids",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("minhash_near_dedup", deduplicate),
    ("source_mixing", mix),
    ("sentencepiece", encode),
]


def run(
    spark: SparkSession, sf_dir: str, output: str | None = None, resume: bool = False
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is saved under its name, with a fingerprint of its input, in the ``TableStore`` at ``output`` (by default
    a new store in the shared folder). Every attempt writes to a new folder, so partial writes cannot affect other
    runs. With ``resume``, stages already completed on identical input are skipped.
    """
    store, docs = open_store(spark, output), spark.read.parquet(
        f"{sf_dir}/documents.parquet"
    )
    fingerprint = " ".join(
        _table_fingerprint(df)
        for df in (docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    )
    for name, stage in STAGES:
        if not (
            resume
            and name in store
            and store.read(f"{name}_input").first()[0] == fingerprint
        ):
            store.replace(name, stage(spark, docs, sf_dir))
            store.replace(
                f"{name}_input",
                spark.range(1, numPartitions=1).select(
                    lit(fingerprint).alias("made_from")
                ),
            )
            store.commit()
        docs, (fingerprint,) = store.read(name), store.folders(name)
    return docs


def _table_fingerprint(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of the files containing a table's rows."""
    files = df.select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    ).distinct()
    return str(files.agg(bit_xor(xxhash64(*files.columns))).first()[0])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus for training."
    )
    parser.add_argument(
        "--data", required=True, help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder that gets a table per stage"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that an earlier run finished",
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output, options.resume)
