"""Jobs that run the text operators on a stored corpus with production settings.

Each job reads full tables from a data directory. Document reports contain digests in place of texts
and token lists, so two runs can be compared without transferring that data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import recipe
from reeltally.llm.chat_rows import collect_turns
from reeltally.llm.chat_template import format_chats
from reeltally.llm.exact_dedup import find_exact_duplicates
from reeltally.llm.expressions import or_empty, sha256
from reeltally.llm.language import identify_languages
from reeltally.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from reeltally.llm.pii import find_personal_data
from reeltally.llm.quality_rules import evaluate_quality
from reeltally.llm.sharding import shard_documents
from reeltally.llm.simhash import find_near_duplicates
from reeltally.llm.tables import read_corpus

# PII kinds that each get their own count column.
_BASE_KINDS = ("email", "ip", "card", "phone")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII per document: counts and a digest for the base kinds, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        items = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(items, ",")

    return find_personal_data(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in _BASE_KINDS
        ),
        sha256(serialize_spans(filter_spans(*_BASE_KINDS))).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards of roughly equal byte size.

    Adding a shard changes every byte-balanced shard, so `grown_shard` is null.
    """
    docs = read_corpus(spark, data_dir).withColumn("text_crc32", F.crc32(or_empty()))
    return shard_documents(docs, recipe.NUM_SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash and its connected component of near duplicates."""
    docs = read_corpus(spark, data_dir)
    components = find_near_duplicates(
        docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE
    )
    return components.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = read_corpus(spark, data_dir)
    return identify_languages(docs, recipe.language_model(docs)).select(
        "doc_id", recipe.held_out().alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's token count, with digests of its token ids and decoded bytes."""
    return recipe.tokenize(read_corpus(spark, data_dir)).drop("token_ids")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group and whether deduplication keeps it."""
    docs = read_corpus(spark, data_dir)
    docs = docs.select("doc_id", "text", sha256(or_empty()).alias("text_sha256"))
    flagged = find_exact_duplicates(docs)
    return flagged.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines deduplication drops per document and a digest of the remaining text."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs)).select(
        "doc_id", "n_lines", "n_dropped", sha256(or_empty()).alias("kept_sha256")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and result under cutoffs calibrated per language."""
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "labels")
    )
    return evaluated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "cutoff_scale",
        "failed_rule",
    )


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each stored conversation, or each part of a long one, as text with a loss mask."""
    return format_chats(
        collect_turns(read_corpus(spark, data_dir, "conversations"))
    ).drop("turns")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix uses from each document, with its source's target."""
    return recipe.plan_training_mix(read_corpus(spark, data_dir)).usage()
