"""Corpus tables, each stored as a `<name>.parquet` file or folder in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reeltally.errors import required_source
from reeltally.model import LONG, STRING, columns

SCHEMAS = {
    "documents": columns(
        doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
    ),
    "labels": columns(doc_id=LONG, quality=LONG, toxic=LONG),
    "conversations": columns(conv_id=LONG, turn=LONG, role=STRING, text=STRING),
}


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table using its declared schema."""
    path = f"{data_dir}/{name}.parquet"
    with required_source(path):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
