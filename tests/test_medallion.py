"""End-to-end tests of the batch job through its Python API and CLI, using synthetic CSV data."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from reeltally.analytics.published import read_gold, read_gold_parquet
from reeltally.context import RunContext
from reeltally.errors import DataQualityError
from reeltally.maintenance.product import export_gold, load_ratings
from reeltally.model import (
    BRONZE_MOVIES,
    BRONZE_RATINGS,
    GOLD,
    LAYERS,
    RATINGS_HEADER,
    SILVER,
)
from reeltally.plans.history import RUN_HISTORY, record_runs
from reeltally.plans.jobs import medallion_run
from reeltally.plans.medallion import (
    csv_source,
    publish_medallion,
    run_medallion,
    run_status,
    write_layers,
)
from reeltally.quality.reconciliation import layer_inventory
from reeltally.sources.archives import read_archives
from reeltally.sources.csv import read_csv
from reeltally.storage.folders import ParquetFolders
from reeltally.storage.warehouse import Batch, Warehouse
from tests.feeds import drop
from tests.support import multiset, make_df, rating, rows, parse_utc

RUN_TIME = parse_utc("2025-01-01 03:00")

CLEAN_RATINGS_CSV = "timestamp,device,rating,movieId,userId\n1704067200,tv,4.0,10,1\n1704067201,tv,3.0,10,2\n"
DIRTY_RATINGS_CSV = """userId,movieId,rating,timestamp
1,10,0.5,1704067200
2,10,5.0,1704153599
2,10,5.0,1704153599
3,10,3.25,1704153600
4,99,4.0,1704067200
5,,2.0,1704067200
6,20,3.0,
7,20,four,1704067200
8,20,0.0,1704067200
9,20,5.5,1704067200
10,20,NaN,1704067200
"""
MOVIES_CSV = """movieId,title,genres
10,Zeta (1999),Drama
10,"Alpha, The (1999)",Drama|War
20,"Say ""Hi"", Bo (2002)",Comedy
30,Unrated (2010),Horror
,No key A,Drama
,No key B,Drama
"""
EXPECTED_CLEAN_GOLD = multiset(
    (date(2024, 1, 1), 10, "Alpha, The (1999)", 2, 3.5, 3.0, 4.0)
)
EXPECTED_DIRTY_GOLD = multiset(
    (date(2024, 1, 1), 10, "Alpha, The (1999)", 3, 3.5, 0.5, 5.0),
    (date(2024, 1, 1), 99, None, 1, 4.0, 4.0, 4.0),
    (date(2024, 1, 1), None, None, 1, 2.0, 2.0, 2.0),
    (date(2024, 1, 2), 10, "Alpha, The (1999)", 1, 3.25, 3.25, 3.25),
    (None, 20, 'Say "Hi", Bo (2002)', 1, 3.0, 3.0, 3.0),
)


@pytest.fixture
def files(tmp_path):
    contents = {
        "clean": CLEAN_RATINGS_CSV,
        "faulty": DIRTY_RATINGS_CSV,
        "movies": MOVIES_CSV,
        "empty": CLEAN_RATINGS_CSV.split("\n")[0],
    }
    for name, text in contents.items():
        (tmp_path / f"{name}.csv").write_text(text)
    return {name: str(tmp_path / f"{name}.csv") for name in [*contents, "absent"]}


@pytest.fixture
def source(spark, files):
    return lambda name, **options: csv_source(
        spark, files[name], files["movies"], **options
    )


def test_run_writes_declared_layers_and_reports_metrics(spark, source, output):
    report = run_medallion(
        source("faulty"),
        output,
        RunContext.create(RUN_TIME),
        as_of=parse_utc("2025-01-01 04:30"),
    )
    for layer in LAYERS:
        assert spark.read.parquet(output.path(layer)).schema == layer.schema
    for layer in (BRONZE_RATINGS, BRONZE_MOVIES, SILVER):
        assert set(output.read(layer).toArrow()["ingested_at"].to_pylist()) == {
            RUN_TIME
        }
    assert rows(read_gold(spark, output.path(GOLD))) == EXPECTED_DIRTY_GOLD
    assert tuple(report.metrics.first()) == (
        *(11, 6, 11, 4, 7, 5),
        *(90.909091, 100.0, 63.636364, 1.5, 66.666667),
    )
    with pytest.raises(DataQualityError, match="dq_completeness_rating_pct"):
        report.summary()
    with pytest.raises(DataQualityError, match="is not Gold"):
        read_gold(spark, output.path(SILVER))


def test_rerun_overwrites_layers(source, output):
    run_medallion(source("faulty"), output)
    summary = run_medallion(source("clean"), output).summary()
    assert rows(output.read(GOLD)) == EXPECTED_CLEAN_GOLD
    assert summary["metrics"]["bronze_ratings_rows"] == 2


def test_empty_source_fails_first_row_count_gate(source, output):
    with pytest.raises(DataQualityError, match="source_ratings_rows"):
        run_medallion(source("empty"), output).summary()


def test_missing_or_invalid_sources_raise_descriptive_errors(spark, source, tmp_path):
    with pytest.raises(DataQualityError, match="absent.csv"):
        source("absent")
    with pytest.raises(DataQualityError, match="lacks userId, rating, timestamp"):
        source("movies")
    (tmp_path / "nothing").mkdir()
    with pytest.raises(DataQualityError, match="nothing"):
        read_csv(spark, str(tmp_path / "nothing"), RATINGS_HEADER)
    with pytest.raises(DataQualityError, match="nothing"):
        read_archives(spark, str(tmp_path / "nothing"))
    with pytest.raises(DataQualityError, match="rating_lines"):
        medallion_run(spark, str(tmp_path / "nothing"))


def test_read_csv_rejects_files_with_inconsistent_column_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("userId,movieId\n1,2\n")
    (tmp_path / "b.csv").write_text("movieId,userId\n2,1\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), ["userId", "movieId"]).collect()


def test_strict_mode_rejects_malformed_number(source):
    assert len(source("clean", strict=True).ratings.collect()) == 2
    with pytest.raises(Exception, match="Malformed rating: four"):
        source("faulty", strict=True).ratings.collect()


def test_failed_run_does_not_overwrite_published_layers(spark, source, warehouse):
    publish_medallion(source("clean"), warehouse)
    published_inventory = rows(layer_inventory(warehouse.snapshot()))
    with pytest.raises(DataQualityError):
        publish_medallion(source("faulty"), warehouse)
    assert rows(layer_inventory(warehouse.snapshot())) == published_inventory
    assert rows(warehouse.read(GOLD)) == EXPECTED_CLEAN_GOLD
    assert (
        rows(read_gold_parquet(spark, f"{warehouse.root}/{GOLD.folder}"))
        == EXPECTED_CLEAN_GOLD
    )
    failed_gates = rows(warehouse.read(RUN_HISTORY), "first_failed_gate")
    assert failed_gates == multiset((None,), ("dq_completeness_rating_pct",))


def test_history_records_each_run_once_with_both_source_paths(
    spark, source, files, output
):
    reports = [run_medallion(source(name), output) for name in ("clean", "empty")]
    history_warehouse = Warehouse(spark, output.root)
    record_runs(history_warehouse, reports[0].record())
    columns = (
        "ratings_path",
        "movies_path",
        "run_id",
        "silver_rows",
        "first_failed_gate",
    )
    assert rows(history_warehouse.read(RUN_HISTORY), *columns) == multiset(
        (files["clean"], files["movies"], "local-run", 2, None),
        (files["empty"], files["movies"], "local-run", 0, "source_ratings_rows"),
    )


def test_row_counts_expose_data_loss_between_source_and_bronze(spark, source, output):
    write_layers(source("faulty"), output, RunContext.create(), through=BRONZE_RATINGS)
    output.overwrite(BRONZE_RATINGS, spark.createDataFrame([], BRONZE_RATINGS.schema))
    metrics_df = run_medallion(source("faulty"), output, resume=True).metrics
    assert rows(metrics_df, "source_ratings_rows", "bronze_ratings_rows") == multiset(
        (11, 0)
    )


def test_resume_rebuilds_when_sources_differ_or_previous_run_completed(
    source, files, output
):
    write_layers(source("clean"), output, RunContext.create(), through=SILVER)
    write_layers(source("faulty"), output, RunContext.create(), resume=True)
    assert rows(output.read(GOLD)) == EXPECTED_DIRTY_GOLD
    Path(files["faulty"]).write_text(CLEAN_RATINGS_CSV)
    write_layers(source("faulty"), output, RunContext.create(), resume=True)
    assert rows(output.read(GOLD)) == EXPECTED_CLEAN_GOLD


def test_incremental_load_updates_published_layers(spark, source, warehouse):
    publish_medallion(source("clean"), warehouse)
    late_df = make_df(spark, "ratings", [rating(movie=10, value=5.0)])
    warehouse.apply(
        Batch("ratings"), load_ratings, late_df, warehouse.read(BRONZE_MOVIES)
    )
    gold_df = read_gold(spark, f"{warehouse.root}/{GOLD.folder}")
    assert rows(gold_df, "ratings_count", "avg_rating") == multiset((3, 4.0))
    assert rows(read_gold_parquet(spark, export_gold(warehouse))) == rows(gold_df)
    assert warehouse.read(SILVER).count() == 3


@pytest.mark.parametrize("finished", range(len(LAYERS)))
def test_resume_skips_completed_layers_and_rebuilds_the_rest(
    spark, source, output, finished
):
    class FailingParquetFolders(ParquetFolders):
        def overwrite(self, table, df):
            if table is LAYERS[finished]:
                Path(self.path(table), "part-half.parquet").write_text("PAR1")
                raise InterruptedError
            return super().overwrite(table, df)

    def list_completed_files():
        return [
            sorted(Path(output.path(layer)).iterdir()) for layer in LAYERS[:finished]
        ]

    write_layers(source("clean"), output, RunContext.create(run_id="older"))
    with pytest.raises(InterruptedError):
        context = RunContext.create(RUN_TIME, run_id="rebuild")
        write_layers(
            source("faulty"),
            FailingParquetFolders(spark, output.root),
            context,
            resume=True,
        )
    assert not run_status(output)["complete"]
    files_before_retry = list_completed_files()

    retry_context = RunContext.create(RUN_TIME + timedelta(hours=1), run_id="rebuild")
    write_layers(source("faulty"), output, retry_context, resume=True)
    assert run_status(output)["complete"]
    assert list_completed_files() == files_before_retry
    assert rows(output.read(GOLD)) == EXPECTED_DIRTY_GOLD
    assert [output.read(layer).count() for layer in LAYERS] == [11, 4, 7, 5]
    assert set(output.read(SILVER).toArrow()["ingested_at"].to_pylist()) == {RUN_TIME}


@pytest.mark.parametrize(
    ("given", "expected"),
    [
        ({}, ("local-trigger", "local-run", None)),
        ({"trigger_source": "", "run_id": "", "dag_id": ""}, ("", "", None)),
        (
            {"trigger_source": "cron", "run_id": "", "dag_id": "d"},
            ("airflow", "airflow-run", "d"),
        ),
        ({"run_id": "r", "dag_id": "d"}, ("airflow", "r", "d")),
    ],
)
def test_trigger_defaults(given, expected):
    context = RunContext.create(RUN_TIME, **given)
    assert (context.trigger_source, context.run_id, context.dag_id) == expected
    assert context.scheduled_at == RUN_TIME
