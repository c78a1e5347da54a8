"""Row keys for processing documents without their text and joining the results back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import packed_row


def identity() -> Column:
    """Build a compact `identity` key that distinguishes rows even with null or duplicate ids.

    The key sorts by id, nulls last.
    """
    content_hash = F.xxhash64(F.struct("*").cast("string"), F.isnull("text"))
    fields = (
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        content_hash.alias("content"),
    )
    return F.struct(*fields).alias("identity")


def join_documents(results: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each result to a single document on `identity`, adding it as a `row` struct column."""
    keyed_docs = docs.select(identity(), packed_row())
    # An id-only scan usually rules out duplicate rows, which avoids sorting all the texts.
    if not docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty():
        keyed_docs = keyed_docs.dropDuplicates(["identity"])
    return keyed_docs.join(results, "identity")
