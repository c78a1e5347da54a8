from collections import Counter, defaultdict

import pytest

from reeltally.llm import jobs
from reeltally.llm.exact_dedup import (
    Bucket,
    IndexSettings,
    build_index,
    drop_exact_duplicates,
    find_exact_duplicates,
    grow_directory,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_matches_definition,
    document,
    documents,
    make_documents,
    prose,
)
from tests.support import multiset, rows

# A third of the rows share one text (a hot key). The rest are duplicate pairs.
SKEWED_TEXTS = [prose(0 if i % 3 == 0 else i // 3, 4) for i in range(900)]


def test_directory_doubles_only_when_split_exceeds_global_depth():
    root = Bucket(0, 0)
    upper = Bucket(1, 1)
    lower = Bucket(1, 0)
    assert grow_directory({}, 5) == [root]
    assert grow_directory({root: 9, upper: 7}, 5) == [
        lower,
        lower,
        Bucket(2, 2),
        Bucket(2, 3),
    ]
    assert grow_directory({root: 9, upper: 5, lower: 4}, 5) == [
        Bucket(2, i) for i in range(4)
    ]
    assert grow_directory({root: 9, upper: 7}, 1) == [lower, upper]


@pytest.mark.parametrize("key_bits", [2, 63])
def test_bucket_splits_and_hash_collisions_do_not_affect_duplicate_groups(
    spark, key_bits
):
    texts = [*SKEWED_TEXTS, "a", "A", "a ", "é", "é"]
    ids_by_text = defaultdict(list)
    for doc_id, text in enumerate(texts):
        ids_by_text[text].append(doc_id)
    docs = make_documents(spark, texts)
    settings = IndexSettings(bucket_bytes=12_000, key_bits=key_bits)
    result_df = find_exact_duplicates(docs, settings)
    assert rows(result_df, "doc_id", "keep_id", "group_size", "kept") == multiset(
        *(
            (doc_id, ids[-1], len(ids), doc_id == ids[-1])
            for ids in ids_by_text.values()
            for doc_id in ids
        )
    )
    expected = [document(ids[-1], text) for text, ids in ids_by_text.items()]
    assert rows(drop_exact_duplicates(docs, settings)) == multiset(*expected)


def test_pages_are_range_partitioned_and_split_hot_keys(spark):
    settings = IndexSettings(bucket_bytes=12_000)
    entries = build_index(
        make_documents(spark, SKEWED_TEXTS), settings, store_texts=False
    ).collect()
    assert max(Counter(entry.page for entry in entries).values()) < 120
    pages = [
        page for _, page in sorted((e.key, e.page) for e in entries if not e.overflow)
    ]
    assert pages == sorted(pages) and len(set(pages)) > 4


def test_identical_rows_across_partitions_are_spread_over_multiple_pages(spark):
    docs = spark.range(2_000, numPartitions=16).selectExpr(
        "7L AS doc_id", "'again' AS text"
    )
    settings = IndexSettings(bucket_bytes=12_000)
    assert (
        max(rows(build_index(docs, settings, store_texts=False), "page").values())
        <= 500
    )
    assert rows(find_exact_duplicates(docs, settings)) == {
        (7, 7, 2_000, True): 1,
        (7, 7, 2_000, False): 1_999,
    }


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(odd_docs):
    dropped = multiset(*(EDGE_CASE_DOCUMENTS[i] for i in (0, 5, 9)))
    assert (
        rows(drop_exact_duplicates(odd_docs))
        == multiset(*EDGE_CASE_DOCUMENTS) - dropped
    )
    duplicates_df = find_exact_duplicates(odd_docs).filter("group_size > 1")
    assert rows(duplicates_df, "doc_id", "keep_id", "group_size", "kept") == multiset(
        (1, 2, 2, False),
        (2, 2, 2, True),
        (5, 5, 3, True),
        (5, 5, 3, False),
        (None, 5, 3, False),
    )


def test_preserves_null_text_in_retained_row(spark):
    docs = documents(spark, [document(1, ""), document(2, None)])
    assert rows(drop_exact_duplicates(docs)) == multiset(document(2, None))


def test_job_matches_sql_definition(spark, sample_dir):
    assert_matches_definition(spark, sample_dir, jobs.exact_duplicates)
