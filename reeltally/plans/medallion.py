"""The end-to-end batch job: build the four layers, compute metrics and check the quality gates.

`run_medallion` overwrites plain Parquet folders before checking the gates, so the layers can be
inspected after a failure. `publish_medallion` checks first, so readers never see a failed run.
Both parse the ratings source once and build each layer from the previous stored layer.
Source metrics are collected during the write, and every run is added to the output's history.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reeltally.context import RunContext
from reeltally.functions.calendar import timestamp_literal
from reeltally.functions.columns import zero_if_null
from reeltally.maintenance import product
from reeltally.model import (
    BRONZE_MOVIES,
    BRONZE_RATINGS,
    GOLD,
    LAYERS,
    MOVIES_HEADER,
    RATINGS_HEADER,
    SILVER,
    Table,
)
from reeltally.plans import layers
from reeltally.plans.history import record_runs
from reeltally.quality.gates import enforce, gate_report
from reeltally.quality.measures import derive_metrics, rating_aggregates, stored_counts
from reeltally.sources.csv import read_csv
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.journal import Journal
from reeltally.storage.warehouse import Transaction, Warehouse

LayerStore = ParquetFolders | Transaction


@dataclass(frozen=True)
class Source:
    """Typed ratings and movies. `location` is the path of both, unless `movies_location` is set."""

    location: str
    ratings: DataFrame
    movies: DataFrame
    movies_location: str | None = None

    @property
    def paths(self) -> dict[str, str]:
        return {
            "ratings_path": self.location,
            "movies_path": self.movies_location or self.location,
        }


@dataclass(frozen=True)
class RunReport:
    """The results of a completed run: one row of metrics and one row per quality gate."""

    source: Source
    context: RunContext
    metrics: DataFrame
    gates: DataFrame

    def summary(self) -> dict:
        """Return sources, trigger and metrics. The first failed gate raises `DataQualityError`."""
        enforce(self.gates)
        return {
            "source": self.source.location,
            "movies_source": self.source.paths["movies_path"],
            "trigger": asdict(self.context),
            "metrics": self.metrics.first().asDict(),
        }

    def record(self) -> DataFrame:
        """Return the run as a history row. Only runs from a stored feed have a `run_key`."""
        metadata = {**self.source.paths, **asdict(self.context), "run_key": None}
        metadata["started_at"] = metadata.pop("run_time")
        return self.metrics.withColumns(
            {
                name: (
                    timestamp_literal(value)
                    if isinstance(value, datetime)
                    else F.lit(value)
                )
                for name, value in metadata.items()
            }
        )


def csv_source(
    spark: SparkSession, ratings_path: str, movies_path: str, *, strict: bool = False
) -> Source:
    """Read two CSV files or folders, failing fast with `DataQualityError` if either is missing."""
    return Source(
        ratings_path,
        layers.cast_ratings(
            read_csv(spark, ratings_path, RATINGS_HEADER), strict=strict
        ),
        layers.cast_movies(read_csv(spark, movies_path, MOVIES_HEADER), strict=strict),
        movies_path,
    )


def run_medallion(
    source: Source,
    output: ParquetFolders,
    context: RunContext | None = None,
    *,
    as_of: datetime | None = None,
    resume: bool = False,
) -> RunReport:
    """Overwrite the four layers, then compute their metrics at `as_of`, which defaults to now."""
    context = write_layers(
        source, output, context or RunContext.create(), resume=resume
    )
    stored_layers = [output.read(layer) for layer in LAYERS]
    report = _build_report(
        source, context, run_status(output)["tallies"], stored_layers, as_of
    )
    record_runs(Warehouse(output.spark, output.root), report.record())
    return report


def publish_medallion(
    source: Source,
    warehouse: Warehouse,
    context: RunContext | None = None,
    *,
    as_of: datetime | None = None,
) -> RunReport:
    """Overwrite all four layers atomically. If a gate fails, raise and leave them unchanged.

    Silver and Gold are partitioned by month so that later loads and streams can update them. Gold
    is also exported as plain Parquet to the same path that `run_medallion` uses.
    """
    context = context or RunContext.create()
    tables = (
        product.LOADED_BRONZE,
        BRONZE_MOVIES,
        product.MONTHLY_SILVER,
        product.MONTHLY_GOLD,
    )
    stored_layers = []
    observed_metrics = {}
    report = None
    try:
        with warehouse.transaction() as transaction:
            for layer, table in zip(LAYERS, tables):
                df, observation = _build_layer(layer, source, transaction, context)
                df = product.with_versions(df, transaction).withColumn(
                    "run_key", F.lit(None)
                )
                stored_layers.append(transaction.overwrite(table, df))
                observed_metrics |= observation.get if observation else {}
            report = _build_report(
                source, context, observed_metrics, stored_layers, as_of
            )
            enforce(report.gates)
    finally:
        if report:
            record_runs(warehouse, report.record())
    product.export_gold(warehouse)
    return report


def write_layers(
    source: Source,
    output: ParquetFolders,
    context: RunContext,
    *,
    resume: bool = False,
    through: Table = GOLD,
) -> RunContext:
    """Write the layers up to and including `through` in order, recording progress after each.

    With `resume`, an incomplete run with the same id and source paths keeps its completed layers
    and its ingestion time. Otherwise the layers are rebuilt. Returns the effective run context.
    """
    journal = _run_journal(output)
    last_entry = journal.last()
    run_identity = {"run_id": context.run_id, **source.paths}
    completed_layers, observed_metrics = [], {}
    if (
        resume
        and run_identity.items() <= last_entry.items()
        and not last_entry["complete"]
    ):
        completed_layers, observed_metrics = (
            last_entry["finished"],
            last_entry["tallies"],
        )
        context = replace(
            context, run_time=datetime.fromisoformat(last_entry["run_time"])
        )

    def record_progress() -> None:
        journal.append(
            {
                **run_identity,
                "run_time": context.run_time.isoformat(),
                "finished": completed_layers,
                "tallies": observed_metrics,
                "complete": len(completed_layers) == len(LAYERS),
            }
        )

    record_progress()
    for layer in LAYERS[len(completed_layers) : LAYERS.index(through) + 1]:
        df, observation = _build_layer(layer, source, output, context)
        output.overwrite(layer, df)
        completed_layers.append(layer.name)
        observed_metrics |= observation.get if observation else {}
        record_progress()
    return context


def run_status(output: ParquetFolders) -> dict:
    """Return the latest run's id, sources and completed layers, and whether it wrote all layers."""
    return _run_journal(output).last()


def _run_journal(output: ParquetFolders) -> Journal:
    return Journal(output.spark, f"{output.root}/_runs")


def _build_layer(
    layer: Table, source: Source, store: LayerStore, context: RunContext
) -> tuple[DataFrame, Observation | None]:
    """Return a layer's DataFrame and, for Bronze, an observation of source metrics from its write.

    Observations are placed after the last shuffle so that retried tasks aren't counted twice.
    """
    observation = Observation()
    if layer is BRONZE_RATINGS:
        ratings = layers.bronze_ratings(source.ratings, context.run_time)
        return ratings.observe(observation, *rating_aggregates()), observation
    if layer is BRONZE_MOVIES:
        movies = layers.bronze_movies(
            source.movies, context.run_time, copies=F.count("*")
        )
        source_row_count = zero_if_null(F.sum("copies")).alias("source_movies_rows")
        return movies.observe(observation, source_row_count), observation
    catalog = store.read(BRONZE_MOVIES)
    if layer is SILVER:
        return layers.silver_ratings(store.read(BRONZE_RATINGS), catalog), None
    return layers.enrich_totals(layers.daily_totals(store.read(SILVER)), catalog), None


def _build_report(
    source: Source,
    context: RunContext,
    observed_metrics: dict[str, int | None],
    stored_layers: list[DataFrame],
    as_of: datetime | None,
) -> RunReport:
    observed_cols = {
        name: F.lit(value).cast("long") for name, value in observed_metrics.items()
    }
    counts = stored_counts(*stored_layers).withColumns(observed_cols)
    lazy_metrics = derive_metrics(counts, as_of or datetime.now(timezone.utc))
    # Collect the single metrics row to the driver so it stays valid if the layers are overwritten.
    metrics = counts.sparkSession.createDataFrame(lazy_metrics.toArrow())
    return RunReport(source, context, metrics, gate_report(metrics))
