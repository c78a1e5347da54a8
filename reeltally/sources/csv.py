"""CSV sources, read from files or from a column of raw lines.

Dialect: comma-delimited, with optional double quotes escaped by doubling, and no backslash
escapes. Blank lines are skipped, empty and missing fields are null, extra fields are dropped,
and whitespace is never trimmed. Readers return strings; casting is a separate step.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reeltally.errors import DataQualityError, required_source
from reeltally.functions.columns import prevent_inlining
from reeltally.functions.text import get_csv_field, split_csv_line, is_non_blank
from reeltally.model import LONG, STRING, columns
from reeltally.operators.joins import lookup_join, shuffle_partitions
from reeltally.storage.files import FileSystem
from reeltally.storage.scratch import materialize

# With enforceSchema disabled, a file with a mismatched header fails instead of being
# read by position.
_READER_OPTIONS = {
    "header": True,
    "escape": '"',
    "enforceSchema": False,
    "maxColumns": 1 << 17,
}

# monotonically_increasing_id stores the row index within a partition in its lowest 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def read_csv(spark: SparkSession, path: str, header: Collection[str]) -> DataFrame:
    """Read the given columns of a CSV file or folder as strings, matching them by name."""
    with required_source(path):
        raw = spark.read.options(**_READER_OPTIONS).csv(path)
    missing = [name for name in header if name not in raw.columns]
    if missing:
        raise DataQualityError(f"The header of {path} lacks {', '.join(missing)}")
    return raw.select(*header)


def read_run_folders(
    spark: SparkSession, folder: str, header: Collection[str]
) -> DataFrame:
    """Read the CSV files in a folder's `run_key=N` partitions as string columns plus `run_key`."""
    schema = columns(**dict.fromkeys(header, STRING), run_key=LONG)
    return (
        spark.read.schema(schema)
        .options(**_READER_OPTIONS)
        .csv(folder)
        .select(schema.names)
    )


def read_csv_stream(
    spark: SparkSession, folder: str, header: Collection[str]
) -> DataFrame:
    """Stream the CSV files that land in a folder, as string columns in `header` order."""
    schema = columns(**dict.fromkeys(header, STRING))
    return spark.readStream.schema(schema).options(**_READER_OPTIONS).csv(folder)


def read_lines(
    spark: SparkSession, path: str, header: Collection[str], run_key: int
) -> DataFrame:
    """Read source files as raw lines, for loads that audit every file and line.

    `file_name` is the file path and `line_id` the line number within it. These loads read fields
    by position, so line 1 must begin with `header`; it is validated and then dropped.
    """
    with required_source(path):
        lines = _with_line_numbers(spark.read.text(path))
    header_rows = split_lines(lines.filter(F.col("line_id") == 1), header)
    if mismatch := header_rows.filter(F.array(*header) != F.lit(list(header))).first():
        raise DataQualityError(
            f"{mismatch.file_name} doesn't begin with {','.join(header)}"
        )
    return lines.filter(F.col("line_id") > 1).select(
        "line_id", "file_name", F.lit(run_key).cast("long").alias("run_key"), "csv_line"
    )


def split_lines(
    lines: DataFrame, header: Collection[str], line_col: str = "csv_line"
) -> DataFrame:
    """Add one string column per header name to every line; blank lines get all nulls."""
    fields = {
        name: get_csv_field("_fields", pos) for pos, name in enumerate(header, start=1)
    }
    tokens = prevent_inlining(F.when(is_non_blank(line_col), split_csv_line(line_col)))
    return lines.withColumn("_fields", tokens).withColumns(fields).drop("_fields")


def parse_lines(
    lines: DataFrame, header: Collection[str], line_col: str = "csv_line"
) -> DataFrame:
    """Drop blank lines and add one string column per header name."""
    return split_lines(lines.filter(is_non_blank(line_col)), header, line_col)


def land_lines(
    lines: DataFrame, header: Collection[str], folder: str, line_col: str = "csv_line"
) -> str:
    """Append stored lines to a folder as CSV files, one per task, each starting with the header."""
    is_first_row = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK) == 0
    text = _file_text(line_col, header, is_first_row)
    lines.select(text).write.mode("append").option("maxRecordsPerFile", 0).text(folder)
    # Write a header-only file so that even an empty input produces a source with a header.
    FileSystem(lines.sparkSession, folder).create_text(
        "header.csv", ",".join(header) + "\n"
    )
    return folder


def land_run_folders(lines: DataFrame, header: Collection[str], folder: str) -> None:
    """Write lines to a new folder as CSV files with headers, in `run_key=N` partitions.

    Each run gets one file per input split that contains its lines, so large runs span many files.
    """
    partition_cols = ("run_key", "split")
    is_first_row = (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy("line_id")) == 1
    )
    output_lines = (
        lines.withColumn("split", F.spark_partition_id())
        .repartition(shuffle_partitions(lines), *partition_cols)
        .select(*partition_cols, _file_text("csv_line", header, is_first_row))
    )
    output_lines.write.option("maxRecordsPerFile", 0).partitionBy(*partition_cols).text(
        folder
    )


def _file_text(line_col: str, header: Collection[str], is_first_row: Column) -> Column:
    header_line = F.when(is_first_row, ",".join(header) + "\n").otherwise("")
    # Spark's CSV reader skips tab-only lines; appending an empty field keeps them as records.
    looks_blank = F.col(line_col).rlike(r"\A[\x00-\x20]*\z") & is_non_blank(line_col)
    return F.concat(
        header_line, line_col, F.when(looks_blank, ",").otherwise("")
    ).alias("text")


def _with_line_numbers(df: DataFrame) -> DataFrame:
    """Number each file's lines from 1, even when the file is read in multiple splits.

    Split boundaries can differ between scans, so the lines are materialized before counting.
    """
    lines = materialize(
        df.select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("row"),
            F.col("value").alias("csv_line"),
        )
    )
    running_count = F.sum("count").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    offsets = (
        lines.groupBy("file_name", "split")
        .agg(F.count("*").alias("count"), F.max("row").alias("last_row"))
        .select(
            "file_name", "split", (running_count - F.col("last_row")).alias("offset")
        )
    )
    with_offsets = lookup_join(lines, materialize(offsets), ["file_name", "split"])
    return with_offsets.withColumn("line_id", F.col("row") + F.col("offset"))
