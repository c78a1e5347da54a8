"""Test the side outputs that ingestion jobs write in addition to the tables they return."""

import pytest

from reeltally.errors import DataQualityError
from reeltally.maintenance.product import MONTHLY_GOLD, MONTHLY_SILVER
from reeltally.model import BRONZE_RATINGS, LAYERS
from reeltally.plans import intake
from reeltally.plans.deliveries import DELIVERY_AUDIT, publish_deliveries
from reeltally.quality.refusals import REJECTED_SOURCES
from reeltally.sources.csv import read_lines
from reeltally.sources.tables import RUN_TIME, read_table, read_tables
from tests.support import multiset, make_df, rows


def test_read_lines_preserves_line_numbers_across_file_splits(
    spark, settings, tmp_path
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "100",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    line_counts = {"long.csv": 300, "short.csv": 2, "header.csv": 1}
    for name, count in line_counts.items():
        (tmp_path / name).write_text(
            "\r\n".join(["\ufeffline", *map(str, range(2, count + 1))])
        )
    expected = [
        (line_number, f"file:{tmp_path}/{name}", 7, str(line_number))
        for name, count in line_counts.items()
        for line_number in range(2, count + 1)
    ]
    assert rows(read_lines(spark, str(tmp_path), ["line"], run_key=7)) == multiset(
        *expected
    )

    (tmp_path / "shifted.csv").write_text(",line\n,2\n")
    with pytest.raises(DataQualityError, match="shifted.csv"):
        read_lines(spark, str(tmp_path), ["line"], run_key=7)


def test_strict_load_reports_line_and_column_for_rejected_files(
    spark, awkward_dir, output
):
    intake.load_strictly(
        read_table(spark, awkward_dir, "rating_lines"), output, RUN_TIME
    )
    rejected = rows(output.read(REJECTED_SOURCES), "source", "error")
    assert rejected == multiset(("faulty.csv", "line 11: malformed rating"))
    assert output.read(BRONZE_RATINGS).count() == 199


def test_every_record_is_either_accepted_or_quarantined(spark, awkward_dir, output):
    lines = read_table(spark, awkward_dir, "rating_lines")
    quarantined = intake.quarantine_ratings(lines, output, RUN_TIME)
    stored = rows(quarantined, "line_id") + rows(
        output.read(intake.ACCEPTED), "line_id"
    )
    assert stored == rows(lines.filter("trim(csv_line) != ''"), "line_id")


def test_record_ingestion_is_idempotent(spark, awkward_dir, warehouse):
    lines, runs = read_tables(spark, awkward_dir, "rating_lines", "ingest_runs")
    for batch in (lines.filter("run_key < 10"), lines, lines):
        with warehouse.transaction() as transaction:
            intake.record_ingestion(transaction, batch, runs, RUN_TIME)
    audit = warehouse.read(intake.INGESTION_AUDIT)
    assert audit.count() == lines.select("run_key", "file_name").distinct().count()
    row_counts = (
        warehouse.read(intake.RATINGS_WITH_LINEAGE).groupBy(*audit.columns[:-1]).count()
    )
    assert rows(row_counts) == rows(audit.filter("row_count > 0"))


def test_rejected_duplicate_and_interrupted_deliveries_leave_layers_unchanged(
    spark, warehouse
):
    def publish_file(file_name, value, title, interrupt=False):
        lines = make_df(spark, "rating_lines", [(1, file_name, 1, f"1,10,{value},0")])
        movies = make_df(spark, "movies", [(10, title, "")])
        with warehouse.transaction() as transaction:
            publish_deliveries(transaction, lines, movies, RUN_TIME)
            if interrupt:
                raise InterruptedError

    def read_published_layers():
        return [rows(warehouse.read(layer)) for layer in (*LAYERS[:-1], MONTHLY_GOLD)]

    publish_file("a.csv", 4.0, "Old")
    before = read_published_layers()
    publish_file("b.csv", 9.0, "Refused")
    publish_file("a.csv", 1.0, "Repeated")
    with pytest.raises(InterruptedError):
        publish_file("c.csv", 1.0, "Interrupted", interrupt=True)
    assert read_published_layers() == before

    publish_file("b.csv", 3.0, "New")
    gold = warehouse.read(MONTHLY_GOLD)
    assert rows(gold, "title", "ratings_count", "avg_rating") == multiset(
        ("New", 2, 3.5)
    )
    assert rows(warehouse.read(MONTHLY_SILVER), "title") == multiset(("New",), ("New",))
    assert rows(
        warehouse.read(DELIVERY_AUDIT), "file_name", "first_failed_gate"
    ) == multiset(("a.csv", None), ("b.csv", "silver_rows"), ("b.csv", None))
