"""Queries that run each operator on a data directory and return one verifiable row per document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trapcast.llm import mixing, sharding
from trapcast.llm.bpe import BpeCodec
from trapcast.llm.language import fit_language_model
from trapcast.llm.quality import assess_quality
from trapcast.llm.secret_scan import BASE_RULES, find_secrets
from trapcast.llm.simhash import SimHashConfig, near_duplicate_groups
from trapcast.llm.tables import read_documents, read_labels
from trapcast.llm.token_counts import count_tokens
from trapcast.llm.toxicity import ToxicityModel, fit_toxicity_model
from trapcast.llm.vocabulary import resolve_tokenizer_path
from trapcast.runtime import new_scratch_path

NEAR_DUPLICATE_CONFIG = SimHashConfig(shingle_words=3, max_distance=3)
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
ENCODING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_TOKENIZER = "word_bpe_49k.json"


def standard_mix_plan(docs: DataFrame) -> DataFrame:
    """Plan a mix with round-robin weights 1, 2, 3, a corpus-sized budget and a 3x rate cap."""
    sources = mixing.with_cycling_weights(
        mixing.source_sizes(docs), SOURCE_WEIGHT_CYCLE
    )
    return mixing.plan_mix(sources, budget_share=1.0, max_rate=3.0)


def standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity classifier on a data directory's labels, holding out 20% for evaluation."""
    labels = read_labels(spark, data_dir).filter(~_in_fold(0, of=5))
    return fit_toxicity_model(read_documents(spark, data_dir), labels)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the standard mix, across all copies, as ``taken``."""
    docs = read_documents(spark, data_dir)
    mixed = mixing.mix(docs, standard_mix_plan(docs), keep_unused=True)
    last_copies = mixed.filter("copy_no = copies")
    return last_copies.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copy_no * size AS taken",
        "source",
        "copies",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each text's token count and SHA-256 hashes of its token ids and decoded text."""
    codec = BpeCodec(spark, resolve_tokenizer_path(ENCODING_TOKENIZER, tokenizer_dir))
    return codec.encode(read_documents(spark, data_dir), decode_again=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded_text, 256) AS decoded_sha256",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's word statistics, quality filter flags and line removal counts."""
    return assess_quality(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
        "lost_chars",
        "sha2(clean_text, 256) AS clean_sha256",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's secrets as ``kind:start:end``, plus counts and a hash for base rules."""

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(secrets, s -> s.kind IN ({', '.join(map(repr, kinds))}))"

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(f"bigint(size({filter_by_kind(kind)})) AS n_{kind}" for kind in base_kinds),
        f"sha2({format_spans(filter_by_kind(*base_kinds))}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def shard_placement(
    spark: SparkSession, data_dir: str, n_shards: int = 24, output: str | None = None
) -> DataFrame:
    """Write the documents as shards and return each stored document's shard assignment.

    ``size`` is the text's byte length plus 8 for the id. ``law`` names the sharding strategy, which
    depends only on the key. ``grown_shard`` is the document's shard if one more shard were added.
    """
    docs = read_documents(spark, data_dir)
    path = output or new_scratch_path(spark)
    stored = sharding.write_shards(docs, path, sharding.equal_weights(n_shards))
    new_shard = sharding.shard_for_key(
        F.col("doc_id"), sharding.equal_weights(n_shards + 1)
    )
    return stored.withColumn("grown_shard", new_shard).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'key' AS law",
        "shard",
        "slot",
        "grown_shard",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's SimHash in hex and the minimum id in its near-duplicate cluster."""
    return near_duplicate_groups(
        read_documents(spark, data_dir), NEAR_DUPLICATE_CONFIG
    ).selectExpr(
        "doc_id", "lower(lpad(hex(simhash), 16, '0')) AS fingerprint", "component_id"
    )


def token_lengths(
    spark: SparkSession,
    data_dir: str,
    max_tokens: int = 2048,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each text's byte and token counts, and whether it exceeds the context length."""
    path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    return count_tokens(read_documents(spark, data_dir), path).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {max_tokens} AS over_limit",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's toxicity score and whether its label, if any, was held out of training."""
    scored = standard_toxicity_model(spark, data_dir).score(
        read_documents(spark, data_dir)
    )
    predicted = F.expr("int(score >= 0.5) AS predicted")
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", predicted
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's main language and its proportion, training on 75% of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    predictions = fit_language_model(docs.filter(~held_out)).identify(docs)
    n_languages = F.size("languages").alias("n_languages")
    flagged = predictions.withColumn("held_out", held_out)
    return flagged.select("doc_id", "held_out", "lang_pred", "score", n_languages)


def _in_fold(fold: int, of: int) -> Column:
    """Test fold membership. A null id yields null, excluding the row from training and holdout."""
    return F.expr(f"crc32(string(doc_id)) % {of} = {fold}")
