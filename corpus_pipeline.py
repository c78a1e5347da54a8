"""Five-stage pipeline that turns raw documents into a tokenised training mix.

Each stage takes the Spark session, the previous stage's output and the data directory.
All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.llm import recipe
from reeltally.llm.exact_dedup import drop_exact_duplicates
from reeltally.llm.language import drop_ambiguous_documents
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.llm.tables import read_corpus
from reeltally.storage.scratch import IterationCheckpointer, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The language model is trained on the documents' own labels. Without labels, the result is empty.
    """
    return drop_ambiguous_documents(docs, recipe.language_model(docs))


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping one row with the largest id. Null is treated as empty."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest id per connected SimHash cluster."""
    return drop_near_duplicates(docs, recipe.SHINGLE_WORDS, recipe.MAX_HAMMING_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, with one row per sampled document and epoch.

    Each row contains only the selected words, and `n_chars` is recomputed to match.
    Documents with no words are dropped.
    """
    mixed_docs = recipe.plan_training_mix(docs).documents()
    return mixed_docs.withColumn("n_chars", F.length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and then decode every row, including duplicates. Null text yields no tokens."""
    return recipe.tokenize(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result to the shared directory.

    After each checkpoint, the stage's scratch files and the previous checkpoint are deleted.
    """
    docs = read_corpus(spark, sf_dir)
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        with scratch_scope():
            docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
