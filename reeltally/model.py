"""Data model: the valid rating range and the schemas of the sources and medallion layers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Valid rating range, inclusive.
MIN_RATING = 0.5
MAX_RATING = 5.0

# CSV header names, in file order, mapped to Bronze column names.
RATINGS_HEADER = {
    "userId": "user_id",
    "movieId": "movie_id",
    "rating": "rating",
    "timestamp": "rating_ts",
}
MOVIES_HEADER = {"movieId": "movie_id", "title": "title", "genres": "genres"}

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def columns(**types: DataType) -> StructType:
    """Build a flat schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True)
class Table:
    """A table definition: folder relative to the storage root, schema and optional partitioning.

    `partition` returns the partition expression. It must have low cardinality, such as calendar
    months, because jobs list the partitions they are about to replace.

    A table with a `key` stores changes as deltas. `combine` merges rows that share a key and must
    be associative and commutative. All rows with the same key must be in the same partition.
    """

    folder: str
    schema: StructType
    partition: Callable[[], Column] | None = None
    key: tuple[str, ...] = ()
    combine: Callable[[DataFrame], DataFrame] | None = None

    @property
    def name(self) -> str:
        return self.folder.replace("/", "_")

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns from `df` in order and cast them to their declared types."""
        return df.selectExpr(
            *(
                f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                for f in self.schema
            )
        )

    def extended(self, **types: DataType) -> Table:
        """Return a copy of this table definition with extra columns appended to its schema."""
        return replace(self, schema=StructType([*self.schema, *columns(**types)]))

    def partitioned(self, partition: Callable[[], Column]) -> Table:
        return replace(self, partition=partition)

    def keyed(self, *key: str, combine: Callable[[DataFrame], DataFrame]) -> Table:
        return replace(self, key=key, combine=combine)


BRONZE_RATINGS = Table(
    "bronze/ratings",
    columns(
        user_id=LONG,
        movie_id=LONG,
        rating=DOUBLE,
        rating_ts=LONG,
        rated_at=TIMESTAMP,
        ingested_at=TIMESTAMP,
    ),
)
BRONZE_MOVIES = Table(
    "bronze/movies",
    columns(movie_id=LONG, title=STRING, genres=STRING, ingested_at=TIMESTAMP),
)
SILVER = Table(
    "silver/ratings_enriched",
    columns(
        movie_id=LONG,
        user_id=LONG,
        rating=DOUBLE,
        rating_ts=LONG,
        rated_at=TIMESTAMP,
        ingested_at=TIMESTAMP,
        title=STRING,
        genres=STRING,
        rating_date=DATE,
    ),
)
GOLD = Table(
    "gold/movie_daily_metrics",
    columns(
        rating_date=DATE,
        movie_id=LONG,
        title=STRING,
        ratings_count=LONG,
        avg_rating=DOUBLE,
        min_rating=DOUBLE,
        max_rating=DOUBLE,
    ),
)

# Layers in build order; each depends only on those before it.
LAYERS = (BRONZE_RATINGS, BRONZE_MOVIES, SILVER, GOLD)

GOLD_KEY = ("rating_date", "movie_id")
