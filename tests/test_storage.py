from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reeltally.errors import CommitConflictError
from reeltally.model import LONG, Table, columns
from reeltally.storage.exports import export_table
from reeltally.storage.files import FileSystem
from reeltally.storage.journal import Journal
from reeltally.storage.scratch import (
    IterationCheckpointer,
    scratch_folder,
    scratch_scope,
    shared_folder,
)
from reeltally.storage.warehouse import Batch, Transaction
from tests.support import (
    multiset,
    make_df,
    rows,
    count_shuffled_rows,
    count_written_rows,
)


def add_up(table):
    return table.groupBy("key").agg(F.sum("value").alias("value"))


UNPARTITIONED_TABLE = Table("plain", columns(key=LONG, value=LONG))
PARTITIONED_TABLE = Table("split", UNPARTITIONED_TABLE.schema, lambda: F.col("key"))
AGGREGATE_TABLE = Table("sums", UNPARTITIONED_TABLE.schema).keyed("key", combine=add_up)


def make_key_value_df(spark, *records):
    return make_df(spark, "key long, value long", records)


def test_journal_returns_latest_entry(spark, tmp_path):
    journal = Journal(spark, str(tmp_path / "journal"))
    assert (journal.last_number(), journal.last()) == (0, {})
    for number in range(1, 20):
        journal.append({"number": number})
        assert (journal.last_number(), journal.last()) == (number, {"number": number})


def test_failed_transaction_rolls_back_all_tables(spark, warehouse):
    warehouse.apply(
        Batch("first"),
        Transaction.append,
        PARTITIONED_TABLE,
        make_key_value_df(spark, (1, 1)),
    )
    with pytest.raises(InterruptedError), warehouse.transaction() as transaction:
        transaction.overwrite(PARTITIONED_TABLE, make_key_value_df(spark, (2, 2)))
        transaction.append(UNPARTITIONED_TABLE, make_key_value_df(spark, (3, 3)))
        assert rows(transaction.read(PARTITIONED_TABLE)) == multiset((2, 2))
        raise InterruptedError
    assert rows(warehouse.read(PARTITIONED_TABLE)) == multiset((1, 1))
    assert rows(warehouse.read(UNPARTITIONED_TABLE)) == multiset()


def test_batch_is_applied_exactly_once(spark, warehouse):
    applied = [
        warehouse.apply(
            Batch("feed", batch_id),
            Transaction.append,
            UNPARTITIONED_TABLE,
            make_key_value_df(spark, (batch_id, 0)),
        )
        for batch_id in (0, 0, 1, 0, 1)
    ]
    assert applied == [True, False, True, False, False]
    assert rows(warehouse.read(UNPARTITIONED_TABLE)) == multiset((0, 0), (1, 0))


def test_out_of_order_batches_are_applied_exactly_once(warehouse):
    batch_ids = (758, 757, 755, 757, 756, 758, 755, 756)
    applied = [
        warehouse.apply(Batch("feed", batch_id), lambda _: None)
        for batch_id in batch_ids
    ]
    assert applied == [True, True, True, False, True, False, False, False]
    assert warehouse.snapshot().batches_applied("feed") == 4


def test_small_deltas_do_not_rewrite_or_shuffle_base(spark, warehouse, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "32k"})
    base_df = spark.range(50_000).selectExpr("nullif(id, 0) AS key", "id AS value")
    warehouse.apply(Batch("base"), Transaction.add, AGGREGATE_TABLE, base_df)
    delta_df = make_key_value_df(spark, (None, 1), (7, 1), (-1, 1)).coalesce(1)
    for batch_id in range(5):
        warehouse.apply(
            Batch("deltas", batch_id), Transaction.add, AGGREGATE_TABLE, delta_df, 3
        )

    snapshot = warehouse.snapshot()
    expected = multiset((None, 5), (7, 12), (-1, 5))
    assert (
        sum(count_written_rows(warehouse)) < 50_030 and len(snapshot.all_folders()) <= 3
    )
    assert rows(snapshot.read(AGGREGATE_TABLE).filter("NOT key <=> value")) == expected
    assert rows(snapshot.read_keys(AGGREGATE_TABLE, delta_df)) == expected
    assert 0 < count_shuffled_rows(snapshot.read(AGGREGATE_TABLE)) < 20
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert 0 < count_shuffled_rows(snapshot.read_keys(AGGREGATE_TABLE, delta_df)) < 20
    with pytest.raises(ValueError, match="has deltas"):
        snapshot.read(Table(AGGREGATE_TABLE.folder, AGGREGATE_TABLE.schema))


def test_deltas_are_compacted_when_large_relative_to_base(spark, warehouse):
    for batch_id in range(3):
        warehouse.apply(
            Batch("feed", batch_id),
            Transaction.add,
            AGGREGATE_TABLE,
            make_key_value_df(spark, (None, 2)),
            2,
        )
    assert len(warehouse.snapshot().all_folders()) == 1
    assert rows(warehouse.read(AGGREGATE_TABLE)) == multiset((None, 6))


def test_export_replaces_only_changed_partitions_and_recovers_from_interruption(
    spark, warehouse, monkeypatch
):
    export_dir = Path(warehouse.root, UNPARTITIONED_TABLE.folder)

    def export_and_read():
        path = export_table(warehouse, PARTITIONED_TABLE, UNPARTITIONED_TABLE)
        assert not any(entry.is_dir() for entry in export_dir.iterdir())
        return rows(spark.read.parquet(path))

    def move_then_fail(fs, *paths):
        monkeypatch.undo()
        fs.move(*paths)
        raise InterruptedError

    assert export_and_read() == multiset()
    warehouse.apply(
        Batch("first"),
        Transaction.append,
        PARTITIONED_TABLE,
        make_key_value_df(spark, (1, 1), (2, 1), (3, 1)),
    )
    assert export_and_read() == multiset((1, 1), (2, 1), (3, 1))
    (unchanged_file,) = export_dir.glob("1@*")
    original_mtime = unchanged_file.stat().st_mtime_ns

    changes_df = make_key_value_df(spark, (2, 5), (None, 5))
    warehouse.apply(
        Batch("second"), Transaction.replace, PARTITIONED_TABLE, changes_df, ["2", "3"]
    )
    monkeypatch.setattr(FileSystem, "move", move_then_fail)
    with pytest.raises(InterruptedError):
        export_and_read()
    assert export_and_read() == multiset((1, 1), (2, 5), (None, 5))
    assert unchanged_file.stat().st_mtime_ns == original_mtime


def test_merge_rewrites_only_affected_partitions_and_retains_old_snapshots(
    spark, warehouse
):
    for records in ([(1, 1), (2, 1), (None, 1)], [(2, 5), (None, 5), (3, 5)]):
        with warehouse.transaction() as transaction:
            transaction.merge(
                PARTITIONED_TABLE, make_key_value_df(spark, *records), add_up
            )
    before = warehouse.snapshot(1)
    after = warehouse.snapshot(2)
    assert rows(before.read(PARTITIONED_TABLE)) == multiset((1, 1), (2, 1), (None, 1))
    assert rows(after.read(PARTITIONED_TABLE)) == multiset(
        (1, 1), (2, 6), (None, 6), (3, 5)
    )
    assert (
        before.folders(PARTITIONED_TABLE)["1"] == after.folders(PARTITIONED_TABLE)["1"]
    )
    replaced_folders = (
        before.folders(PARTITIONED_TABLE)["2"]
        + before.folders(PARTITIONED_TABLE)["none"]
    )
    assert warehouse.superseded_folders(oldest_kept=2) == set(replaced_folders)


def test_append_unseen_treats_nulls_as_equal(spark, warehouse):
    with warehouse.transaction() as transaction:
        transaction.append_unseen(
            PARTITIONED_TABLE,
            make_key_value_df(spark, (None, None), (1, None), (1, None)),
        )
        appended_df = transaction.append_unseen(
            PARTITIONED_TABLE, make_key_value_df(spark, (None, None), (1, None), (1, 2))
        )
    assert rows(appended_df) == multiset((1, 2))
    assert rows(warehouse.read(PARTITIONED_TABLE)) == multiset(
        (None, None), (1, None), (1, 2)
    )


def test_concurrent_write_raises_commit_conflict(spark, warehouse):
    with pytest.raises(
        CommitConflictError
    ), warehouse.transaction() as stale_transaction:
        stale_transaction.append(UNPARTITIONED_TABLE, make_key_value_df(spark, (1, 1)))
        warehouse.apply(
            Batch("faster"),
            Transaction.append,
            UNPARTITIONED_TABLE,
            make_key_value_df(spark, (2, 2)),
        )
    assert rows(warehouse.read(UNPARTITIONED_TABLE)) == multiset((2, 2))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second
    assert shared_folder(spark) in first


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    before = scratch_folder(spark, "before")
    with scratch_scope():
        inside = scratch_folder(spark, "inside")
    after = scratch_folder(spark, "after")
    exists = [
        FileSystem(spark, folder).exists(".") for folder in (before, inside, after)
    ]
    assert exists == [True, False, True]


def test_checkpointer_retains_only_latest_checkpoint(spark):
    checkpointer = IterationCheckpointer()
    first_df = checkpointer.store(spark.range(1, numPartitions=1))
    second_df = checkpointer.store(first_df.select((first_df.id + 1).alias("id")))
    folders = (df.inputFiles()[0].rpartition("/")[0] for df in (first_df, second_df))
    assert [FileSystem(spark, folder).exists(".") for folder in folders] == [
        False,
        True,
    ]
    assert rows(second_df) == multiset((1,))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
