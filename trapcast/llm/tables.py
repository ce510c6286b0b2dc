"""Schemas and readers for the corpus tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trapcast.sources.tables import table_path

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
DOCUMENT_COLUMNS = [field.split()[0] for field in DOCUMENTS_SCHEMA.split(",")]
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: one row per document, with its language and source."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(
        table_path(data_dir, "documents")
    )


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) quality and toxicity labels, which cover a subset of documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(table_path(data_dir, "labels"))
