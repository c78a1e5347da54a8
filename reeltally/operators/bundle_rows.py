"""Arrow helpers that serialize and deserialize the compressed row bundles used by `bundles`.

This code runs on executors and imports nothing else from the library.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

# Number of rows processed at a time, which bounds a task's memory usage.
_MAX_BUFFERED_ROWS = 1 << 19


def coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine small record batches into tables of bounded size."""
    buffered, num_rows = [], 0
    for batch in batches:
        buffered.append(batch)
        num_rows += len(batch)
        if num_rows >= _MAX_BUFFERED_ROWS:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffered)


def sorted_distinct(rows: pa.Table) -> pa.Table:
    distinct = rows.group_by(rows.column_names, use_threads=False).aggregate([])
    return distinct.combine_chunks().sort_by(
        [(name, "ascending") for name in rows.column_names]
    )


def bundle_by_block(rows: pa.Table) -> pa.RecordBatch:
    """Group by the first column, `block`, and compress each group's other columns into a bundle."""
    rows = sorted_distinct(rows)
    blocks, counts = np.unique(rows["block"].to_numpy(), return_counts=True)
    rows, offsets = rows.drop_columns("block"), np.cumsum(counts) - counts
    bundles = [
        compress(rows.slice(offset, count)) for offset, count in zip(offsets, counts)
    ]
    return pa.record_batch({"block": blocks, "bundle": bundles})


def compress(rows: pa.Table) -> bytes:
    """Serialize rows to Parquet, using delta encoding to store sorted integers compactly."""
    integer_cols = [
        field.name for field in rows.schema if pa.types.is_integer(field.type)
    ]
    buffer = pa.BufferOutputStream()
    pq.write_table(
        rows,
        buffer,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
        column_encoding=dict.fromkeys(integer_cols, "DELTA_BINARY_PACKED"),
    )
    return buffer.getvalue().to_pybytes()


def decompress(*bundles: pa.BinaryScalar) -> pa.Table:
    files = (pq.ParquetFile(pa.BufferReader(bundle.as_buffer())) for bundle in bundles)
    return pa.concat_tables(file.read(use_threads=False) for file in files)
