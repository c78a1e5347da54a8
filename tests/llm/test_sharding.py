import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reeltally.llm import jobs
from reeltally.llm.sharding import shard_documents, write_shards
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    make_documents,
    prose,
    read_stored_rows,
)
from tests.support import multiset, rows


def group_rows_by_shard(sharded_rows):
    """Group rows by shard in slot order, asserting that slots are contiguous from zero."""
    shards = defaultdict(list)
    for row in sorted(sharded_rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def assert_balanced(shards, num_shards):
    sizes = [sum(row.size for row in shard) for shard in shards.values()]
    assert list(shards) == list(range(num_shards))
    assert sizes == pytest.approx([sum(sizes) / num_shards] * num_shards, rel=0.06)


def test_shards_are_balanced_key_ranges_with_skewed_sizes(spark):
    docs = make_documents(
        spark, ["x" * (300 if i < 400 else i % 7) for i in range(3_000)]
    )
    shards = group_rows_by_shard(
        shard_documents(docs, 5, key=-F.col("doc_id")).collect()
    )
    assert_balanced(shards, 5)
    assert [row.doc_id for shard in shards.values() for row in shard] == list(
        range(3_000)
    )[::-1]


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark):
    docs = make_documents(
        spark, [prose(0 if i % 3 == 0 else i // 6, 5) for i in range(6_000)]
    )
    sharded_rows = (
        shard_documents(docs, 8).withColumn("task", F.spark_partition_id()).collect()
    )
    assert_balanced(group_rows_by_shard(sharded_rows), 8)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in sharded_rows}
    )
    assert shards_per_text.pop(prose(0, 5)) >= 3
    assert set(shards_per_text.values()) == {1}
    assert max(Counter(row.task for row in sharded_rows).values()) < 1_000


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    docs = make_documents(spark, [prose(i % 150, i % 9) for i in range(400)])
    expected, actual = (
        rows(shard_documents(docs.repartition(count), 3)) for count in (1, 7)
    )
    assert expected == actual


def test_assigns_all_edge_case_rows_with_more_shards_than_rows(odd_docs):
    sharded_rows = shard_documents(odd_docs, 20).collect()
    assert set(group_rows_by_shard(sharded_rows)) <= set(range(20))
    expected = [
        (*record, len((record[1] or "").encode()) + 1) for record in EDGE_CASE_DOCUMENTS
    ]
    assert multiset(*(row[:6] for row in sharded_rows)) == multiset(*expected)


def test_rejects_zero_shards(odd_docs):
    with pytest.raises(ValueError, match="at least one"):
        shard_documents(odd_docs, 0)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    docs = make_documents(spark, [prose(i, 5) for i in range(500)])
    write_shards(shard_documents(docs, 2), str(tmp_path / "shards"))
    shard_files = [
        sorted(folder.glob("*.parquet")) for folder in tmp_path.glob("shards/shard=*")
    ]
    slots = [
        pq.read_table(files, partitioning=None)["slot"].to_pylist()
        for files in shard_files
    ]
    assert len(slots) == 2 and sum(map(len, slots)) == 500
    assert all(shard == list(range(len(shard))) for shard in slots)


def test_job_distributes_all_documents_across_eight_balanced_shards(spark, sample_dir):
    result = jobs.byte_balanced_shards(spark, sample_dir).collect()
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in read_stored_rows(sample_dir)
    }
    assert multiset(*(row[:4] for row in result)) == multiset(
        *(
            (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
            for doc_id, text in texts.items()
        )
    )
    sizes = [
        sum(row.size for row in shard) for shard in group_rows_by_shard(result).values()
    ]
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=max(row.size for row in result)
    )
