from reeltally.llm import jobs
from reeltally.llm.line_dedup import apply_keep_bitmaps, build_keep_bitmaps
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    assert_matches_definition,
    document,
    documents,
    make_documents,
    prose,
)
from tests.support import multiset, rows

FOOTER = "All rights reservéd."


def deduplicate_lines(docs):
    return apply_keep_bitmaps(docs, build_keep_bitmaps(docs))


def get_deduplicated_texts(spark, texts):
    return [
        row.text
        for row in sorted(deduplicate_lines(make_documents(spark, texts)).collect())
    ]


def test_only_last_document_keeps_all_occurrences_of_shared_line(spark):
    last_text = f"{FOOTER}\nown\n{FOOTER}"
    texts = [
        f"own\n \t{FOOTER}\r\n\n{FOOTER}",
        "ALL RIGHTS RESERVéD.",
        last_text,
        LONG_TEXT,
    ]
    assert get_deduplicated_texts(spark, texts) == ["own\n", "", last_text, LONG_TEXT]


def test_keeps_short_rare_and_differently_accented_lines(spark):
    short_line = "é" * 19
    texts = [f"{short_line}\n{FOOTER}\n{FOOTER}"] * 2 + [
        f"{short_line}\n{FOOTER.upper()}"
    ]
    assert get_deduplicated_texts(spark, texts) == texts


def test_deduplicates_line_shared_by_all_documents_across_partitions(spark):
    bodies = [prose(i // 3, 4) for i in range(600)]
    expected = [body if i % 3 == 2 else "" for i, body in enumerate(bodies)]
    expected[-1] += f"\n{FOOTER}"
    assert (
        get_deduplicated_texts(spark, [f"{body}\n{FOOTER}" for body in bodies])
        == expected
    )


def test_bitmaps_are_run_length_encoded_and_exclude_text(spark):
    texts = [f"{FOOTER}\n{LONG_TEXT}\n{FOOTER}\n{FOOTER}\nend", FOOTER, FOOTER]
    first, second = sorted(build_keep_bitmaps(make_documents(spark, texts)).collect())
    assert list(first.asDict()) == ["doc_id", "text_hash", "n_dropped", "keep_runs"]
    assert (first.n_dropped, first.keep_runs) == (3, [(1, 2_000), (2_003, 1)])
    assert (second.n_dropped, second.keep_runs) == (1, [])


def test_counts_duplicate_rows_as_one_document_and_empty_text_as_one_line(odd_docs):
    expected = [
        (*record, (record[1] or "").count("\n") + 1, 0)
        for record in EDGE_CASE_DOCUMENTS
    ]
    assert rows(deduplicate_lines(odd_docs)) == multiset(*expected)


def test_null_ids_sort_first_and_duplicate_rows_do_not_inflate_drop_counts(spark):
    docs = documents(
        spark, [document(doc_id, FOOTER) for doc_id in (None, None, -2, -1, -1)]
    )
    assert rows(deduplicate_lines(docs), "doc_id", "text", "n_dropped") == multiset(
        (None, "", 1), (None, "", 1), (-2, "", 1), (-1, FOOTER, 0), (-1, FOOTER, 0)
    )


def test_job_matches_sql_definition(spark, sample_dir):
    assert_matches_definition(spark, sample_dir, jobs.shared_lines)
