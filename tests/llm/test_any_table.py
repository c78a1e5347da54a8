"""Test that document operators accept empty input and extra columns of any name and type."""

import re
from importlib.resources import files

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES
from reeltally.llm import recipe
from reeltally.llm.exact_dedup import find_exact_duplicates
from reeltally.llm.language import identify_languages
from reeltally.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from reeltally.llm.pii import find_personal_data
from reeltally.llm.quality_rules import evaluate_quality
from reeltally.llm.sharding import shard_documents
from reeltally.llm.simhash import find_near_duplicates
from tests.llm.corpora import documents
from tests.support import rows


def as_operator(stage):
    return lambda docs: stage(docs.sparkSession, docs, "")


OPERATORS = {
    "personal_data": find_personal_data,
    "shards": lambda docs: shard_documents(docs, 3),
    "near_duplicates": find_near_duplicates,
    "languages": lambda docs: identify_languages(docs, recipe.language_model(docs)),
    "exact_duplicates": find_exact_duplicates,
    "shared_lines": lambda docs: apply_keep_bitmaps(
        docs, build_keep_bitmaps(docs, 5, 2)
    ),
    "quality": lambda docs: evaluate_quality(
        docs, docs.withColumn("quality", F.lit(1))
    ),
    "mix_usage": lambda docs: recipe.plan_training_mix(docs).usage(),
    **{name: as_operator(stage) for name, stage in STAGES},
}


def internal_column_names():
    """Return quoted identifiers in the operator source, a superset of its internal column names."""
    modules = (
        file for file in files("reeltally.llm").iterdir() if file.name.endswith(".py")
    )
    return {
        name
        for file in modules
        for name in re.findall(r'"([a-z_]+)"', file.read_text())
    }


def as_text(df, names):
    return rows(df.select(*(F.col(name).cast("string") for name in names)))


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_operator_handles_extra_columns_and_empty_input(spark, odd_docs, operator):
    base_df = operator(odd_docs)

    names = sorted({"a.b", *internal_column_names()} - set(odd_docs.columns))
    wide_df = odd_docs.selectExpr(
        "*", "map(1, 2) AS unordered", *(f"7 AS `{n}`" for n in names)
    )
    assert as_text(operator(wide_df), base_df.columns) == as_text(
        base_df, base_df.columns
    )

    empty_df = operator(documents(spark, []))
    assert (empty_df.dtypes, empty_df.collect()) == (base_df.dtypes, [])
