"""Forecast weekly rating counts per movie.

A single regression, trained on the full history of all movies, predicts the next weeks from
short- and long-term rating rates. It is iteratively reweighted to minimize absolute error, so that
spikes from releases and brigading don't dominate the fit.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.calendar import calendar_day
from reeltally.functions.columns import zero_if_null
from reeltally.learning.evaluation import report_evaluation
from reeltally.operators.joins import union_by_name
from reeltally.plans.layers import dated_ratings
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.scratch import materialize

RATE_SPANS = (1, 4, 13, 52)
_FEATURES = [*(f"rate_{span}" for span in RATE_SPANS), "median_of_3"]
_REWEIGHTING_ITERATIONS = 2


def forecast_activity(
    ratings: DataFrame, start_date: date, output: ParquetFolders, horizon: int = 4
) -> DataFrame:
    """Return forecast and actual counts per movie for `horizon` weeks from `start_date`.

    Only movies rated before `start_date` are included. The model is trained on every period of
    that length between a movie's first rating and `start_date`. Its mean absolute error is
    reported alongside two baselines: predicting zero and repeating the last week.
    """
    examples = materialize(_build_examples(ratings, start_date, horizon))
    examples = examples.select(
        "*", F.posexplode("actuals").alias("ahead", "actual_count")
    )
    rate = _fit_rate(examples.filter(F.col("origin") < 0))

    # The median minimizes absolute error, so convert the rate to an approximate Poisson median.
    median = F.greatest(F.floor(rate + 1 / 3), F.lit(0)).cast("double")
    forecasts = examples.filter(F.col("origin") == 0).withColumn(
        "forecast_count", median
    )

    predictions = {
        "model": F.col("forecast_count"),
        "zero": F.lit(0),
        "last_week": F.col("rate_1"),
    }
    errors = [
        F.avg(F.abs(F.col("actual_count") - p)).alias(name)
        for name, p in predictions.items()
    ]
    report_evaluation(forecasts.agg(*errors), "mean_absolute_error", output)
    return forecasts.select(
        "movie_id",
        F.date_add(calendar_day(start_date), 7 * F.col("ahead")).alias("week_start"),
        "actual_count",
        "forecast_count",
    )


def _build_examples(ratings: DataFrame, start_date: date, horizon: int) -> DataFrame:
    """Build lagged features and target counts for each movie and forecast `origin` week.

    Origins step back from week 0 (`start_date`) for as long as the movie has earlier ratings.
    """
    week = F.floor(F.datediff("rating_date", calendar_day(start_date)) / 7).alias(
        "week"
    )
    weekly_counts = materialize(
        dated_ratings(ratings, "movie_id").groupBy("movie_id", week).count()
    )
    origins = (
        weekly_counts.groupBy("movie_id")
        .agg(F.min("week").alias("first"))
        .filter(F.col("first") < 0)
        .withColumn(
            "week", F.explode(F.sequence(F.lit(0), F.col("first") + 1, F.lit(-horizon)))
        )
    )
    age_weeks = F.col("week") - F.col("first")

    def rolling_sum(start: int, end: int) -> Column:
        window = Window.partitionBy("movie_id").orderBy("week").rangeBetween(start, end)
        return zero_if_null(F.sum("count").over(window))

    rates = [
        rolling_sum(-span, -1) / F.least(age_weeks, F.lit(span)) for span in RATE_SPANS
    ]
    median = F.sort_array(F.array(*(rolling_sum(i, i) for i in (-3, -2, -1))))[1].cast(
        "double"
    )
    examples = union_by_name(weekly_counts, origins).select(
        "movie_id",
        F.when(age_weeks > 0, F.col("week")).alias("origin"),
        *(feature.alias(name) for feature, name in zip([*rates, median], _FEATURES)),
        F.array(*(rolling_sum(i, i) for i in range(horizon))).alias("actuals"),
    )
    return examples.filter(F.col("origin").isNotNull())


def _fit_rate(train_df: DataFrame) -> Column:
    """Fit the weekly rate and return it as an expression, or `rate_4` if `train_df` is empty."""
    rate = F.col("rate_4")
    if train_df.isEmpty():
        return rate
    train_df = train_df.withColumn("features", array_to_vector(F.array(*_FEATURES)))
    regression = LinearRegression(
        labelCol="actual_count", weightCol="weight", regParam=1e-6
    )
    for _ in range(_REWEIGHTING_ITERATIONS):
        # The square root is a Poisson noise floor, so near-perfect fits aren't overweighted.
        error = F.abs(F.col("actual_count") - rate) + F.sqrt(1 + F.col("rate_4"))
        model = regression.fit(train_df.withColumn("weight", 1 / error))
        terms = (
            F.col(name) * float(c) for name, c in zip(_FEATURES, model.coefficients)
        )
        rate = sum(terms, F.lit(model.intercept))
    return rate
