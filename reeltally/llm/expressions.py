"""Column expressions shared by the text operators. Only built-in functions are used."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column

# ASCII whitespace that separates words, for use inside a regex character class.
WHITESPACE_CHARS = r"\x20\x09-\x0D"
WORD_PATTERN = f"[^{WHITESPACE_CHARS}]+"


def or_empty(text: ColumnOrName = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: ColumnOrName = "text") -> Column:
    return F.regexp_extract_all(or_empty(text), F.lit(WORD_PATTERN), 0)


def lines(text: ColumnOrName = "text") -> Column:
    """Split the text on newlines. An empty text yields one empty line."""
    return F.split(or_empty(text), "\n")


def sha256(value: ColumnOrName) -> Column:
    """Return the SHA-256 digest of binary data or UTF-8 text as lowercase hex."""
    return F.sha2(value, 256)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once even if it is read per array element."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def array_literal(values: list, element_type: str) -> Column:
    """Build an array from a single literal; `lit` would create an expression per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def packed_row() -> Column:
    """Pack all columns into a `row` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_rows(df: DataFrame, **columns: ColumnOrName) -> DataFrame:
    """Expand the struct created by `packed_row`, adding or replacing the given columns."""
    row = F.col("row")
    for name, value in columns.items():
        row = row.withField(name, as_column(value))
    return df.select(row.alias("row")).select("row.*")
