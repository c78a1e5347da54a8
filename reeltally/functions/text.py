"""Expressions for parsing CSV lines, titles and genre lists."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.columns import ColumnOrName, as_column

# A CSV field and its trailing comma. Possessive quantifiers avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_RELEASE_YEAR_PATTERN = r"\(([0-9]{4})\)\z"


def is_non_blank(line: ColumnOrName) -> Column:
    """Check whether a line contains any non-space characters."""
    return F.trim(line) != ""


def split_csv_line(line: ColumnOrName) -> Column:
    """Split a line on commas outside double quotes. Use `get_csv_field` to read the fields.

    Unlike `from_csv`, this needs no fixed field order or count, so lines that come from files
    with different headers can share one DataFrame.
    """
    line = as_column(line)
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def get_csv_field(fields: ColumnOrName, position: int | Column) -> Column:
    """Return the unquoted field at 1-based `position`, or null if it is empty or missing."""
    raw = F.try_element_at(fields, F.lit(position))
    unquoted = F.replace(
        raw.substr(F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(raw.isin("", '""'), None).when(raw.like('"%"'), unquoted).otherwise(raw)
    )


def parse_genres(genres: ColumnOrName) -> Column:
    """Parse a pipe-delimited genre list into distinct, trimmed, lowercase names."""
    names = F.transform(F.split(genres, r"\|"), lambda name: F.lower(F.trim(name)))
    return F.array_distinct(F.array_remove(names, ""))


def title_key(title: ColumnOrName) -> Column:
    """Normalize a title's case and spacing, returning null for a blank title."""
    return F.nullif(F.regexp_replace(F.lower(F.trim(title)), " +", " "), F.lit(""))


def release_year(title: ColumnOrName) -> Column:
    """Extract the year from a title's trailing `(YYYY)`, or null if there is none."""
    return F.nullif(
        F.regexp_extract(F.rtrim(title), _RELEASE_YEAR_PATTERN, 1), F.lit("")
    ).cast("int")
