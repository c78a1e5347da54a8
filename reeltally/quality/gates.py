"""Data quality gates: declarative rules evaluated as column expressions, so the same rules apply
to a whole run, a single load or a single source file.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reeltally.errors import DataQualityError
from reeltally.operators.joins import full_outer_join_all
from reeltally.quality.measures import (
    COMPLETENESS,
    FRESHNESS,
    LAYER_COUNTS,
    UNIQUENESS,
    VALIDITY,
    row_count,
)

log = logging.getLogger(__name__)

_COMPARISONS = {">": operator.gt, ">=": operator.ge, "<=": operator.le}


@dataclass(frozen=True)
class Gate:
    """A rule that passes if `metric op bound` is true. `bound` is a number or a metric name."""

    metric: str
    op: str
    bound: float | str
    name: str | None = None

    @property
    def rule(self) -> str:
        return self.name or self.metric

    @property
    def metrics(self) -> list[str]:
        return (
            [self.metric, self.bound] if isinstance(self.bound, str) else [self.metric]
        )

    def limit(self) -> Column:
        return F.col(self.bound) if isinstance(self.bound, str) else F.lit(self.bound)

    def passed(self) -> Column:
        """Return a non-null boolean column. A null metric fails the gate."""
        return _COMPARISONS[self.op](F.col(self.metric), self.limit()).eqNullSafe(True)


POSITIVE_COUNTS = tuple(Gate(metric, ">", 0) for metric in LAYER_COUNTS)
NO_ROW_GROWTH = Gate("silver_rows", "<=", "bronze_ratings_rows", name="no_row_growth")

# Quality SLAs for the data product: three percentages and a maximum age in hours.
THRESHOLDS = (
    Gate(COMPLETENESS, ">=", 99.0),
    Gate(UNIQUENESS, ">=", 100.0),
    Gate(VALIDITY, ">=", 99.0),
    Gate(FRESHNESS, "<=", 24.0),
)

RUN_GATES = (*POSITIVE_COUNTS, NO_ROW_GROWTH, *THRESHOLDS)
PERCENTAGE_GATES = tuple(
    gate for gate in THRESHOLDS if gate.metric in (COMPLETENESS, VALIDITY)
)
LOAD_GATES = (
    Gate("bronze_ratings_rows", ">", 0),
    Gate("silver_rows", ">", 0),
    *PERCENTAGE_GATES,
)
STREAM_GATES = (Gate("queue_push_count", ">", 0), Gate("queue_pop_count", ">", 0))


def required_metrics(gates: Sequence[Gate] = RUN_GATES) -> list[str]:
    """Return the distinct metrics referenced by the gates, in order of first use."""
    return list(dict.fromkeys(metric for gate in gates for metric in gate.metrics))


def presence_report(metrics: DataFrame, gates: Sequence[Gate] = RUN_GATES) -> DataFrame:
    """Return one row per required metric, distinguishing missing columns from null values."""
    rows = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("metric"),
            F.lit(name in metrics.columns).alias("present"),
            (F.col(name) if name in metrics.columns else F.lit(None))
            .cast("double")
            .alias("observed"),
        )
        for ordinal, name in enumerate(required_metrics(gates), start=1)
    ]
    return metrics.select(F.inline(F.array(*rows)))


def gate_report(metrics: DataFrame, gates: Sequence[Gate] = RUN_GATES) -> DataFrame:
    """Return one row per gate for a single row of metrics. Fail fast if a metric is missing."""
    missing = [name for name in required_metrics(gates) if name not in metrics.columns]
    if missing:
        raise DataQualityError(
            f"Required metrics were not measured: {', '.join(missing)}"
        )
    rows = [
        F.struct(
            F.lit(ordinal).alias("ordinal"),
            F.lit(gate.rule).alias("rule"),
            F.col(gate.metric).cast("double").alias("observed"),
            F.lit(gate.op).alias("op"),
            gate.limit().cast("double").alias("bound"),
            gate.passed().alias("passed"),
        )
        for ordinal, gate in enumerate(gates, start=1)
    ]
    return metrics.select(F.inline(F.array(*rows)))


def row_growth_report(bronze_ratings: DataFrame, silver: DataFrame) -> DataFrame:
    """Evaluate only the row growth gate, which detects join fan-out."""
    counts = full_outer_join_all(
        row_count(bronze_ratings, "bronze_ratings_rows"),
        row_count(silver, "silver_rows"),
    )
    return gate_report(counts, [NO_ROW_GROWTH])


def first_failed_gate(gates: Sequence[Gate] = RUN_GATES) -> Column:
    """Return the name of the first failed gate for each row of metrics, or null if all pass."""
    return F.coalesce(*(F.when(~gate.passed(), gate.rule) for gate in gates))


def enforce(report: DataFrame) -> None:
    """Raise `DataQualityError` for the failed gate with the lowest ordinal, if there is one."""
    if failure := _first_failure(report):
        raise DataQualityError(failure)


def warn_of_failure(report: DataFrame) -> None:
    """Log a warning for the first failed gate instead of raising."""
    if failure := _first_failure(report):
        log.warning(failure)


def _first_failure(report: DataFrame) -> str | None:
    row = report.filter(~F.col("passed")).orderBy("ordinal").first()
    if row is None:
        return None
    return f"Gate {row.rule} failed: observed {row.observed}, required {row.op} {row.bound}"
