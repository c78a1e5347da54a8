"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices.

Only a hash, a document key and a position are shuffled for each line. These are range-partitioned
by hash and sorted by document and position, so one pass finds the document that retains each line.
The output is a run-length-encoded keep bitmap per document, which is small enough to store and can
be applied the next time the texts are read. Only built-in functions are used.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reeltally.functions.columns import prevent_inlining, hash_bucket
from reeltally.llm.expressions import let, lines, or_empty, packed_row, unpack_rows
from reeltally.operators.joins import find_hot_keys, shuffle_partitions
from reeltally.storage.scratch import materialize

_LINE_KEY = ("hash", "check")
_DOCUMENT_KEY = ("doc_id", "text_hash")


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `n_dropped` and `keep_runs` for documents with lines to drop.

    Lines are normalized by trimming ASCII whitespace and lowercasing A to Z, then compared by a
    128-bit hash. A normalized line of at least `min_length` code points that appears in at least
    `min_documents` documents is kept only in the one with the largest id, which retains all its
    occurrences. `keep_runs` lists the zero-based `start` and `length` of each run of kept lines.

    Rows with the same id and text count as one document. Null ids sort lowest, and different texts
    with the same id are ordered by hash. A null or empty text is treated as one empty line.
    """
    duplicates = _find_duplicate_occurrences(
        materialize(_extract_line_occurrences(docs, min_length)), min_documents
    )
    dropped_by_doc = duplicates.groupBy(*_DOCUMENT_KEY, "n_lines").agg(
        F.sort_array(F.collect_set("position")).alias("dropped")
    )
    return dropped_by_doc.select(
        *_DOCUMENT_KEY,
        F.size("dropped").cast("long").alias("n_dropped"),
        _complement_runs(F.col("dropped"), F.col("n_lines")).alias("keep_runs"),
    )


def apply_keep_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each text to its kept lines, adding `n_lines` (the original count) and `n_dropped`.

    A document without a bitmap keeps its text. If every line is dropped, the text becomes empty.
    """
    keyed_docs = docs.select(
        F.struct("doc_id", _text_hash()).alias("document"), packed_row()
    )
    bitmaps = bitmaps.select(
        F.struct(*_DOCUMENT_KEY).alias("document"), "n_dropped", "keep_runs"
    )

    def join_kept_lines(all_lines: Column) -> Column:
        runs = F.transform(
            "keep_runs", lambda run: F.slice(all_lines, run.start + 1, run.length)
        )
        return F.array_join(F.flatten(runs), "\n")

    unchanged_text = F.when(F.col("keep_runs").isNull(), F.col("row.text"))
    return unpack_rows(
        keyed_docs.join(bitmaps, "document", "left"),
        text=unchanged_text.otherwise(let(lines("row.text"), join_kept_lines)),
        n_lines=F.size(lines("row.text")).cast("long"),
        n_dropped=F.coalesce("n_dropped", F.lit(0)),
    )


def _text_hash() -> Column:
    return F.xxhash64(or_empty()).alias("text_hash")


def _extract_line_occurrences(docs: DataFrame, min_length: int) -> DataFrame:
    doc_lines = docs.select("doc_id", _text_hash(), lines().alias("lines"))
    with_counts = doc_lines.withColumn("n_lines", F.size("lines"))
    exploded = with_counts.select(
        *_DOCUMENT_KEY, "n_lines", F.posexplode_outer("lines").alias("position", "line")
    )
    stripped = F.btrim("line", F.lit(string.whitespace))
    # `lower` is much faster than `translate`, but would also change non-ASCII letters.
    key = F.when(
        F.length("line") == F.octet_length("line"), F.lower(stripped)
    ).otherwise(F.translate(stripped, string.ascii_uppercase, string.ascii_lowercase))
    keyed = exploded.withColumn("key", prevent_inlining(key)).filter(
        F.length("key") >= min_length
    )
    hashes = {"hash": F.xxhash64("key"), "check": F.xxhash64(F.lit(1), "key")}
    return keyed.withColumns(hashes).drop("line", "key")


def _find_duplicate_occurrences(
    occurrences: DataFrame, min_documents: int
) -> DataFrame:
    """Return the occurrences of each shared line outside the document that retains it.

    Lines too frequent for one task are salted by document, using the `lane` column. The top-ranked
    documents of the salt buckets are then compared, one row per bucket.
    """
    is_hot = F.col("hash").isin(find_hot_keys(occurrences.select("hash")))
    salt = F.when(is_hot, hash_bucket(shuffle_partitions(occurrences), *_DOCUMENT_KEY))
    doc_order = [F.desc(name) for name in _DOCUMENT_KEY]
    salted_window = Window.partitionBy(*_LINE_KEY, "lane")
    ranked = (
        occurrences.withColumn("lane", salt)
        .repartitionByRange(*_LINE_KEY, "lane")
        .sortWithinPartitions(*_LINE_KEY, "lane", *doc_order, "position")
        .withColumn("rank", F.dense_rank().over(salted_window.orderBy(*doc_order)))
        .withColumn("holders", F.max("rank").over(salted_window))
    )
    is_shared = F.col("holders") >= min_documents
    is_salted = F.col("lane").isNotNull()
    candidates = materialize(
        ranked.filter(is_salted | (is_shared & (F.col("rank") > 1)))
    )

    salted = candidates.filter(is_salted)
    top_docs = (
        salted.filter(F.col("rank") == 1)
        .select(*_LINE_KEY, *_DOCUMENT_KEY, "holders")
        .distinct()
    )
    canonical_docs = top_docs.groupBy(*_LINE_KEY).agg(
        F.max(F.struct(*_DOCUMENT_KEY)).alias("keeper"),
        F.sum("holders").alias("holders"),
    )
    # Safe to broadcast: there is one row per hot line, and `find_hot_keys` bounds their number.
    hot_duplicates = salted.drop("holders").join(
        F.broadcast(canonical_docs.filter(is_shared)), list(_LINE_KEY)
    )
    hot_duplicates = hot_duplicates.filter(
        F.struct(*_DOCUMENT_KEY) != F.col("keeper")
    ).drop("keeper")
    return candidates.filter(~is_salted).unionByName(hot_duplicates)


def _complement_runs(dropped: Column, n_lines: Column) -> Column:
    """Return the runs of positions below `n_lines` that are not in the sorted `dropped` array."""
    starts = F.concat(
        F.array(F.lit(0)), F.transform(dropped, lambda position: position + 1)
    )
    runs = F.zip_with(
        starts,
        F.concat(dropped, F.array(n_lines)),
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run.length > 0)
