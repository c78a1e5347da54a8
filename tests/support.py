"""Helpers for building test DataFrames and comparing results with DuckDB."""

import math
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reeltally.definitions import with_shared_views
from reeltally.sources.tables import SCHEMAS


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def epoch(text):
    return int(parse_utc(text).timestamp())


def make_arrow_table(schema, rows):
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples; `schema` is a feed name or a DDL string."""
    schema = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def rating(user=1, movie=1, value=4.0, at="2024-01-01", ingested="2024-12-31", run=1):
    """Build one row of the ratings feed."""
    return (
        user,
        movie,
        value,
        epoch(at) if isinstance(at, str) else at,
        parse_utc(ingested),
        run,
    )


def rows(df, *names):
    """Collect a DataFrame as a multiset of tuples, optionally selecting columns by name."""
    return Counter(map(tuple, (df.select(*names) if names else df).collect()))


def multiset(*tuples):
    return Counter(tuples)


def sum_plan_metric(df, node_name, metric):
    """Execute the query and sum a metric over the physical plan nodes named `node_name`."""

    def sum_subtree(plan):
        if plan.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return sum_subtree(plan.plan())
        children = plan.children()
        node_value = (
            plan.metrics().apply(metric).value() if plan.nodeName() == node_name else 0
        )
        return node_value + sum(
            sum_subtree(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df):
    return sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")


def count_written_rows(warehouse):
    """Return the row count of each data file in the warehouse, including superseded files."""
    return [
        pq.read_metadata(file).num_rows
        for file in Path(warehouse.root).rglob("*.parquet")
    ]


def get_final_plan(df):
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


class ReferenceDatabase:
    """DuckDB database exposing a directory of feeds, the shared views and named Spark results."""

    def __init__(self, data_dir, **results):
        self._connection = duckdb.connect()
        self._connection.execute("SET timezone = 'UTC'")
        for name in SCHEMAS:
            self._connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, df in results.items():
            self._connection.register(name, df.toArrow())

    def relation(self, query):
        return self._connection.sql(with_shared_views(query))

    def rows(self, query):
        return self.relation(query).fetchall()

    def value(self, query):
        return self.rows(query)[0][0]

    def assert_same(self, name, query):
        """Assert equal schemas and rows, ignoring row order, with a 1e-9 tolerance for doubles."""
        actual = self._connection.sql(f"FROM {name}")
        expected = self._connection.sql(query)
        assert _get_column_types(actual) == _get_column_types(expected)
        actual = _sorted_rows(actual)
        expected = _sorted_rows(expected)
        assert len(actual) == len(expected)
        for got, wanted in zip(actual, expected):
            assert got == wanted or all(
                map(_is_close, got, wanted)
            ), f"{got} != {wanted}"


def _get_column_types(relation):
    dtypes = (str(dtype).removesuffix(" WITH TIME ZONE") for dtype in relation.types)
    return list(zip(relation.columns, dtypes))


def _sorted_rows(relation):
    """Return sorted rows with non-double columns cast to strings.

    Doubles come last in the sort key because floating-point error could change the row order.
    """
    exact = [
        f'"{name}"::{dtype}::VARCHAR'
        for name, dtype in _get_column_types(relation)
        if dtype != "DOUBLE"
    ]
    inexact = [
        f'"{name}"' for name, dtype in _get_column_types(relation) if dtype == "DOUBLE"
    ]
    query = f"SELECT {', '.join(exact + inexact)} FROM side ORDER BY ALL"
    return relation.query("side", query).fetchall()


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
