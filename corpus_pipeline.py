"""Preprocessing pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last returns the documents table schema. All columns are nullable, text length is
unbounded, extra columns are ignored, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.llm import queries
from trapcast.llm.bpe import BpeCodec
from trapcast.llm.mixing import mix
from trapcast.llm.secret_scan import redact_secrets
from trapcast.llm.simhash import drop_near_duplicates
from trapcast.llm.tables import DOCUMENT_COLUMNS, read_documents
from trapcast.llm.vocabulary import resolve_tokenizer_path
from trapcast.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in ``sf_dir``.

    Predictions depend only on the text (null is treated as empty), so duplicate rows are either
    all kept or all dropped.
    """
    return queries.standard_toxicity_model(spark, sf_dir).drop_toxic(
        docs.select(DOCUMENT_COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest ``doc_id`` in each group.

    Null IDs sort last, identical rows collapse to one, and all texts with no words form one group.
    """
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), queries.NEAR_DUPLICATE_CONFIG
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and recompute ``n_chars`` for rows whose text changed.

    All rows are preserved, including duplicates, and null text stays null.
    """
    hashed_df = docs.select(*DOCUMENT_COLUMNS, F.xxhash64("text").alias("before"))
    n_chars = F.expr("if(xxhash64(text) = before, n_chars, length(text))")
    return redact_secrets(hashed_df).withColumn("n_chars", n_chars).drop("before")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to match its target weight.

    A null source is treated as a separate source, null text counts as zero words, and duplicate
    rows are counted individually.
    """
    docs = docs.select(DOCUMENT_COLUMNS)
    return mix(docs, queries.standard_mix_plan(docs)).select(DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token IDs and flag whether they decode to the original text.

    Every row is encoded, preserving duplicates from upsampling. Null or empty text has no tokens.
    """
    codec = BpeCodec(spark, resolve_tokenizer_path(queries.ENCODING_TOKENIZER))
    return codec.encode(docs, decode_again=True).selectExpr(
        "doc_id",
        "lang",
        "source",
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "decoded_text = coalesce(text, '') AS round_trips",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
