"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus table directory.
All stages except the last return only the columns of `documents`. Every stage handles nulls in
any column, duplicate rows and empty input, and text is never truncated.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.execution import materialize_result
from meterloom.llm import (
    decontamination,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
)
from meterloom.llm.corpus import DOCUMENT_COLUMNS, read_table
from meterloom.llm.queries import EOS_TOKEN_ID, TOKENIZER_FILE
from meterloom.llm.tokenizing import resolve_vocabulary_path


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the default quality policy, including null and empty text."""
    return quality_rules.filter_by_policy(docs.select(*DOCUMENT_COLUMNS))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ID.

    Rows with a null ID or no words in their text are not clustered.
    """
    return near_duplicates.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Rows with null or empty text are kept."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), benchmark_df
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders, keeping all rows. Update `n_chars` where text changed."""
    redacted = F.explode(F.array(secret_scan.redact_secrets("text"))).alias("redacted")
    new_length = F.when(F.col("redacted") != F.col("text"), F.length("redacted"))
    return (
        docs.select(*DOCUMENT_COLUMNS, redacted)
        .withColumns(
            {"text": F.col("redacted"), "n_chars": F.coalesce(new_length, "n_chars")}
        )
        .select(*DOCUMENT_COLUMNS)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return packed sequence segments with their token IDs. Null text yields only the EOS token."""
    segments_df = packing.pack_documents(
        docs, resolve_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return segments_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each to Parquet, and return the final output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs
