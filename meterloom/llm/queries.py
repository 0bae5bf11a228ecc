"""Queries that run each operator with its production settings on a folder of corpus tables.

When an operator produces files, token ids or spans, the query returns their digests, which are
small enough to compare between runs.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterloom.execution import create_scratch_folder
from meterloom.llm import (
    decontamination,
    importance,
    language_id,
    near_duplicates,
    packing,
    quality_rules,
    secret_scan,
    token_counts,
    token_files,
    warc,
)
from meterloom.llm.corpus import read_table
from meterloom.llm.tokenizing import resolve_vocabulary_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
UNIGRAM_VOCABULARY_FILE = "piece_bpe_32k.model"
RESAMPLE_FRACTION = 0.8

# DuckDB reference query for the expected result of `archived_pages`.
ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload FROM pages
), ranked AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM ranked
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% marked `held_out` are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = language_id.fit_language_model(documents.filter(~held_out))
    return language_id.identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset and checksum."""
    output_dir = create_scratch_folder(spark, "tokens")
    documents = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        documents, output_dir, resolve_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and results under the base and standard policies."""
    metrics_path = f"{create_scratch_folder(spark, 'quality')}/ledger"
    metrics = quality_rules.write_quality_metrics(
        read_table(spark, data_dir, "documents"), metrics_path
    )
    return quality_rules.apply_policy(metrics, quality_rules.STANDARD_POLICY).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality_rules.is_rejected_by(quality_rules.BASE_POLICY).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of known-pattern spans, plus all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.format_string("%s:%d:%d", s.kind, s.start, s.end)
        )
        return F.array_join(parts, ",")

    known_kinds = [pattern.kind for pattern in secret_scan.KNOWN_PATTERNS]
    documents = read_table(spark, data_dir, "documents")
    return secret_scan.scan_secrets(documents, whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        F.sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document that contains a benchmark item, with the item and its position."""
    return decontamination.find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unigram tokens in each document."""
    model_file = resolve_vocabulary_path(UNIGRAM_VOCABULARY_FILE)
    vocabulary = token_counts.UnigramVocabulary.from_sentencepiece(model_file)
    return token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read back each record's metadata."""
    chunks = warc.pages_to_chunks(
        read_table(spark, data_dir, "pages"), datetime.now(UTC)
    )
    archives = warc.write_archives(chunks, create_scratch_folder(spark, "archives"))
    return warc.list_records(warc.read_chunks(archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weight and selection, targeting those labelled good and non-toxic."""
    documents = read_table(spark, data_dir, "documents")
    target_labels = read_table(spark, data_dir, "labels").filter(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    model = importance.fit_importance_model(
        importance.select_target_documents(documents, target_labels), documents
    )
    return importance.resample(documents, model, RESAMPLE_FRACTION)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    documents = read_table(spark, data_dir, "documents")
    return packing.pack_documents(
        documents, resolve_vocabulary_path(TOKENIZER_FILE), EOS_TOKEN_ID
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )
