"""Jobs that run the batch pipeline, or one of its steps, on a folder of stored feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltally.context import RunContext
from reeltally.functions.calendar import timestamp_literal
from reeltally.maintenance.product import read_current_gold
from reeltally.model import (
    BRONZE_MOVIES,
    BRONZE_RATINGS,
    GOLD,
    MOVIES_HEADER,
    RATINGS_HEADER,
    SILVER,
)
from reeltally.operators.joins import lookup_join, union_by_name
from reeltally.operators.rows import (
    drop_null_rows,
    with_constant_timestamp,
    with_timestamp,
)
from reeltally.plans import history, intake, layers
from reeltally.plans.deliveries import publish_deliveries
from reeltally.plans.drops import archive_source, scan_rating_members
from reeltally.plans.medallion import Source, csv_source, run_medallion, write_layers
from reeltally.quality.gates import (
    enforce,
    first_failed_gate,
    row_growth_report,
    warn_of_failure,
)
from reeltally.quality.measures import FRESHNESS
from reeltally.quality.reconciliation import layer_inventory
from reeltally.sources.archives import (
    archive_id,
    archive_names,
    check_archives,
    land_archives,
    unpack,
)
from reeltally.sources.csv import land_lines, land_run_folders, parse_lines, read_csv
from reeltally.sources.tables import MEASURE_TIME, RUN_TIME, read_table, read_tables
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.scratch import scratch_folder
from reeltally.storage.warehouse import Warehouse

LOCAL_ZONE = "Europe/Warsaw"


def medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four Parquet layers from CSV files, log any gate failure and return Gold."""
    output = ParquetFolders.temporary(spark)
    report = run_medallion(
        _landed_source(spark, data_dir),
        output,
        RunContext.create(RUN_TIME),
        as_of=MEASURE_TIME,
    )
    warn_of_failure(report.gates)
    return output.read(GOLD)


def medallion_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline and return one row: trigger context, metrics and the first failed gate."""
    report = run_medallion(
        _landed_source(spark, data_dir),
        ParquetFolders.temporary(spark),
        RunContext.create(RUN_TIME),
        as_of=MEASURE_TIME,
    )
    return report.metrics.select(
        F.lit(report.context.trigger_source).alias("trigger_source"),
        F.lit(report.context.run_id).alias("run_id"),
        timestamp_literal(report.context.scheduled_at).alias("scheduled_at"),
        "*",
        first_failed_gate().alias("first_failed_gate"),
    ).drop("source_uniqueness_movie_id_pct")


def medallion_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record and return all runs, even failed ones, with paths relative to the landing folder."""
    lines, movies, runs = read_tables(
        spark, data_dir, "rating_lines", "movie_lines", "ingest_runs"
    )
    landing_dir = scratch_folder(spark, "landing")
    warehouse = Warehouse.temporary(spark)
    ratings_root = f"{landing_dir}/ratings"
    movies_path = f"{landing_dir}/movies"
    land_run_folders(lines, RATINGS_HEADER, ratings_root)
    land_lines(movies, MOVIES_HEADER, movies_path)

    landed_runs = lookup_join(lines.select("run_key").distinct(), runs, "run_key")
    run_metrics = history.measure_landed_runs(
        landed_runs, ratings_root, movies_path, RUN_TIME
    )
    history.record_runs(warehouse, run_metrics)
    prefix = F.lit(f"{landing_dir}/")
    paths = {name: F.replace(name, prefix) for name in ("ratings_path", "movies_path")}
    return (
        warehouse.read(history.RUN_HISTORY)
        .withColumns(paths)
        .drop("started_at", FRESHNESS)
    )


def archive_medallion_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four Parquet layers from zip archives, log rejected archives and return Gold."""
    output = ParquetFolders.temporary(spark)
    archives, file_names = _landed_archives(spark, data_dir)
    source = archive_source(archives, data_dir, output, names=file_names)
    report = run_medallion(
        source, output, RunContext.create(RUN_TIME), as_of=MEASURE_TIME
    )
    warn_of_failure(report.gates)
    return output.read(GOLD)


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only the delivered files that pass their quality gates, and return Gold."""
    warehouse = Warehouse.temporary(spark)
    lines = read_table(spark, data_dir, "rating_lines")
    with warehouse.transaction() as transaction:
        publish_deliveries(transaction, lines, type_movies(spark, data_dir), RUN_TIME)
    return read_current_gold(warehouse.snapshot())


def bronze_ratings_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the ratings CSV, add timestamps and write it to Bronze."""
    bronze = layers.bronze_ratings(
        layers.cast_ratings(scan_ratings_csv(spark, data_dir)), RUN_TIME
    )
    return ParquetFolders.temporary(spark).overwrite(BRONZE_RATINGS, bronze)


def bronze_movies_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and deduplicate the movies CSV, add the ingestion time and write it to Bronze."""
    bronze = layers.bronze_movies(
        layers.cast_movies(scan_movies_csv(spark, data_dir)), RUN_TIME
    )
    return ParquetFolders.temporary(spark).overwrite(BRONZE_MOVIES, bronze)


def silver_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and check for join fan-out caused by duplicate movie ids."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    silver = ParquetFolders.temporary(spark).overwrite(
        SILVER, layers.silver_ratings(ratings, layers.movie_catalog(movies))
    )
    enforce(row_growth_report(ratings, silver))
    return silver


def gold_daily_metrics(
    spark: SparkSession, data_dir: str, output: ParquetFolders | None = None
) -> DataFrame:
    """Write the Gold daily metrics to Parquet and read them back."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    gold = layers.gold_metrics(ratings, layers.movie_catalog(movies))
    return (output or ParquetFolders.temporary(spark)).overwrite(GOLD, gold)


def gold_local_days(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute Gold metrics by local date in `zone`, where DST can make a day 23 or 25 hours."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return layers.gold_metrics(ratings, layers.movie_catalog(movies), zone)


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw string fields of every ratings.csv in every readable archive."""
    archives, file_names = _landed_archives(spark, data_dir)
    records = scan_rating_members(
        archives, ParquetFolders.temporary(spark), names=file_names
    )
    aliases = ("user_text", "movie_text", "rating_text", "timestamp_text")
    fields = [F.col(name).alias(alias) for name, alias in zip(RATINGS_HEADER, aliases)]
    return records.select(archive_id(), "member", "record_no", *fields)


def archive_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each archive contains both files, non-empty and with the required columns."""
    archives = read_table(spark, data_dir, "source_archives").select(
        F.col("archive_id").cast("string").alias("archive"),
        F.col("zip_bytes").alias("content"),
    )
    checked = check_archives(unpack(archives))
    return checked.select(archive_id(), "status", "ratings_records", "movies_records")


def ingestion_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ingestion audit: rows loaded per run and file, with the run's trigger context."""
    warehouse = Warehouse.temporary(spark)
    lines, runs = read_tables(spark, data_dir, "rating_lines", "ingest_runs")
    with warehouse.transaction() as transaction:
        intake.record_ingestion(transaction, lines, runs, RUN_TIME)
    return warehouse.read(intake.INGESTION_AUDIT)


def strict_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in strict mode and report each file's loaded rows and first malformed number, if any."""
    lines = read_table(spark, data_dir, "rating_lines")
    return intake.load_strictly(lines, ParquetFolders.temporary(spark), RUN_TIME)


def quarantine_bad_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the source lines excluded from Silver, with rejection reasons."""
    lines = read_table(spark, data_dir, "rating_lines")
    return intake.quarantine_ratings(lines, ParquetFolders.temporary(spark), RUN_TIME)


def scan_ratings_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed ratings CSV as strings, matching columns by header name."""
    return read_csv(spark, _land_ratings(spark, data_dir), RATINGS_HEADER)


def scan_movies_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed movies CSV as strings, matching columns by header name."""
    return read_csv(spark, _land_movies(spark, data_dir), MOVIES_HEADER)


def type_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating lines into Bronze column names and types; malformed values become null."""
    lines = read_table(spark, data_dir, "rating_lines")
    return layers.cast_ratings(parse_lines(lines, RATINGS_HEADER))


def type_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse movie lines into Bronze column names and types; malformed ids become null."""
    lines = read_table(spark, data_dir, "movie_lines")
    return layers.cast_movies(parse_lines(lines, MOVIES_HEADER))


def filter_valid_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose rating is in the valid range."""
    return layers.valid_ratings(read_table(spark, data_dir, "ratings"))


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with a non-null rating, including NaN."""
    return drop_null_rows(read_table(spark, data_dir, "ratings"), "rating")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each rating's epoch time to a `rated_at` timestamp."""
    return with_timestamp(
        read_table(spark, data_dir, "ratings"), "rating_ts", "rated_at"
    )


def stamp_ingestion_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run's ingestion time to every catalog row."""
    return with_constant_timestamp(read_table(spark, data_dir, "movies"), RUN_TIME)


def derive_rating_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the UTC `rating_date` to every rating."""
    return layers.with_rating_date(read_table(spark, data_dir, "ratings"))


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the catalog by movie id."""
    return layers.movie_catalog(read_table(spark, data_dir, "movies"))


def enrich_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join the movie title and genres to all ratings, including invalid ones."""
    ratings, movies = read_tables(spark, data_dir, "ratings", "movies")
    return layers.enrich_ratings(ratings, layers.movie_catalog(movies))


def bronze_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both Bronze tables, with a `layer` column identifying each row's table."""
    ratings = layers.bronze_ratings(type_ratings(spark, data_dir), RUN_TIME)
    movies = layers.bronze_movies(type_movies(spark, data_dir), RUN_TIME)
    return union_by_name(
        ratings.select(F.lit(BRONZE_RATINGS.name).alias("layer"), "*"),
        movies.select(F.lit(BRONZE_MOVIES.name).alias("layer"), "*"),
    )


def sink_layers_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four layers from typed feeds and return a summary of each stored table."""
    output = ParquetFolders.temporary(spark)
    source = Source(data_dir, *read_tables(spark, data_dir, "ratings", "movies"))
    write_layers(source, output, RunContext.create(RUN_TIME))
    return layer_inventory(output)


def _land_ratings(spark: SparkSession, data_dir: str) -> str:
    lines = read_table(spark, data_dir, "rating_lines")
    return land_lines(lines, RATINGS_HEADER, scratch_folder(spark, "ratings-csv"))


def _land_movies(spark: SparkSession, data_dir: str) -> str:
    lines = read_table(spark, data_dir, "movie_lines")
    return land_lines(lines, MOVIES_HEADER, scratch_folder(spark, "movies-csv"))


def _landed_source(spark: SparkSession, data_dir: str) -> Source:
    return csv_source(
        spark, _land_ratings(spark, data_dir), _land_movies(spark, data_dir)
    )


def _landed_archives(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    archives = read_table(spark, data_dir, "source_archives")
    return land_archives(archives, scratch_folder(spark, "archives")), archive_names(
        archives
    )
