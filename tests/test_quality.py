from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from reeltally.errors import DataQualityError
from reeltally.model import BRONZE_RATINGS
from reeltally.plans.layers import gold_metrics, movie_catalog, silver_ratings
from reeltally.quality import gates
from reeltally.quality.conformance import conformance_report
from reeltally.quality.measures import (
    COMPLETENESS,
    FRESHNESS,
    UNIQUENESS,
    VALIDITY,
    rating_measures,
)
from reeltally.quality.reconciliation import reconcile_by_month
from tests.support import multiset, make_df, rating, rows, parse_utc


def make_quality_metrics(spark, values, age=timedelta(0), uniqueness=100.0):
    ratings_df = make_df(spark, "ratings", [rating(value=value) for value in values])
    metrics_df = rating_measures(ratings_df, parse_utc("2024-12-31") + age)
    return metrics_df.withColumn(UNIQUENESS, F.lit(uniqueness))


@pytest.mark.parametrize(
    ("case", "failure"),
    [
        ({"values": [4.0] * 99 + [None]}, None),
        ({"values": [4.0] * 98 + [None]}, COMPLETENESS),
        ({"values": [4.0] * 99 + [float("nan")]}, None),
        ({"values": [4.0] * 98 + [float("nan")]}, VALIDITY),
        ({"values": [9.0], "uniqueness": 99.999999}, UNIQUENESS),
        ({"values": [4.0], "age": timedelta(hours=24)}, None),
        ({"values": [4.0], "age": timedelta(hours=24, seconds=1)}, FRESHNESS),
        ({"values": []}, COMPLETENESS),
    ],
)
def test_quality_gate_threshold_boundaries(spark, case, failure):
    metrics_df = make_quality_metrics(spark, **case)
    assert (
        metrics_df.select(gates.first_failed_gate(gates.THRESHOLDS)).first()[0]
        == failure
    )
    report_df = gates.gate_report(metrics_df, gates.THRESHOLDS)
    if failure is None:
        gates.enforce(report_df)
    else:
        with pytest.raises(DataQualityError, match=failure):
            gates.enforce(report_df)


def test_missing_metric_is_distinguished_from_null_metric(spark):
    metrics_df = make_quality_metrics(spark, []).drop(UNIQUENESS)
    report_df = gates.presence_report(metrics_df, gates.THRESHOLDS[:2])
    assert rows(report_df) == multiset(
        (1, COMPLETENESS, True, None), (2, UNIQUENESS, False, None)
    )
    with pytest.raises(DataQualityError, match=f"not measured: {UNIQUENESS}"):
        gates.gate_report(metrics_df, gates.THRESHOLDS)


def test_duplicate_catalog_ids_fail_row_growth_and_reconciliation_checks(spark):
    ratings_df = make_df(spark, "ratings", [rating()])
    movies_df = make_df(spark, "movies", [(1, "A", "x"), (1, "B", "x")])
    for catalog_df, should_pass in (
        (movie_catalog(movies_df), True),
        (movies_df, False),
    ):
        silver_df = silver_ratings(ratings_df, catalog_df)
        gold_df = gold_metrics(ratings_df, catalog_df)
        assert (
            gates.row_growth_report(ratings_df, silver_df).first().passed is should_pass
        )
        assert (
            reconcile_by_month(ratings_df, silver_df, gold_df).first().balanced
            is should_pass
        )


def test_conformance_report_handles_already_typed_source(spark):
    records = [(1, 1.5, 0), (None, None, 0)]
    source_df = make_df(spark, "user_id long, movie_id double, extra int", records)
    report_df = conformance_report(source_df, "typed", BRONZE_RATINGS.schema[:3])
    assert rows(report_df) == multiset(
        ("typed", "user_id", "long", True, 2, 1, 0),
        ("typed", "movie_id", "long", True, 2, 1, 1),
        ("typed", "rating", "double", False, 2, None, None),
    )
