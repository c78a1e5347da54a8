"""Settings shared by the corpus jobs and the corpus pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.bpe import encode, load_vocabulary
from reeltally.llm.expressions import sha256
from reeltally.llm.language import fit_language_model
from reeltally.llm.mixing import Mix, plan_mix, repeating_weights
from reeltally.llm.output_codes import LanguageModel

NUM_SHARDS = 8
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def held_out() -> Column:
    """Return whether a document is in the 25% holdout set. False if `doc_id` is null."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def language_model(docs: DataFrame) -> LanguageModel:
    """Fit a language classifier on the labelled documents outside the holdout set."""
    return fit_language_model(docs.filter(~held_out()))


def plan_training_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus, capped at two epochs, with source weights cycling 5, 2, 1."""
    return plan_mix(docs, repeating_weights(5, 2, 1), budget=1.5, max_epochs=2)


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's token IDs, token count, and SHA-256 hashes of the IDs and decoded bytes."""
    encoded_df = encode(
        docs, load_vocabulary(VOCABULARY_FILE, tokenizer_dir), round_trip=True
    )
    return encoded_df.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        sha256(F.array_join(F.col("token_ids").cast("array<string>"), ",")).alias(
            "ids_sha256"
        ),
        sha256("decoded").alias("decoded_sha256"),
        "token_ids",
    )
