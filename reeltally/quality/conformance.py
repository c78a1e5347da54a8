"""Validate a source against its layer's declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from reeltally.functions.numbers import parse_as


def conformance_report(source: DataFrame, layer: str, schema: StructType) -> DataFrame:
    """Report whether each schema column is present, and count its null and uncastable values.

    `source` uses the schema's column names, with string or typed values. It is scanned once.
    """

    def profile_field(field: StructField) -> Column:
        is_present = field.name in source.columns
        nulls = uncastable = F.lit(None).cast("long")
        if is_present:
            value = F.col(field.name)
            type_matches = source.schema[field.name].dataType == field.dataType
            typed = (
                value
                if type_matches
                else parse_as(value.cast("string"), field.dataType)
            )
            nulls = F.count("*") - F.count(value)
            uncastable = F.count(value) - F.count(typed)
        return F.struct(
            F.lit(layer).alias("layer"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.typeName()).alias("declared_type"),
            F.lit(is_present).alias("present"),
            F.count("*").alias("row_count"),
            nulls.alias("null_count"),
            uncastable.alias("uncastable_count"),
        )

    profiles = source.agg(
        F.array(*(profile_field(field) for field in schema)).alias("columns")
    )
    return profiles.select(F.inline("columns"))
