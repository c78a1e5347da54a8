"""Write and decompress zip files, which Spark has no built-in operators for.

This code runs on executors and imports nothing else from the library.
"""

from __future__ import annotations

import io
import lzma
import re
import zipfile
import zlib
from collections.abc import Collection, Iterable, Iterator
from itertools import islice
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs

# Keep blocks small, because Spark reads thousands of stored blocks per batch.
BLOCK_CHARACTERS = 8_192
_BLOCKS_PER_BATCH = 1_000

_BLANK_LINE = re.compile(r"\n *(?=\n|\Z)")

BLOCK_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member_no": pa.int32(),
        "member": pa.string(),
        "header": pa.string(),
        "records_before": pa.int64(),
        "records": pa.string(),
        "record_count": pa.int64(),
        "error": pa.string(),
    }
)

# Exceptions that zipfile raises for corrupt, encrypted or unsupported archives.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def inflate(
    batches: Iterable[pa.RecordBatch], names: Collection[str], block_characters: int
) -> Iterator[pa.RecordBatch]:
    """Decompress (archive, content) rows into record blocks without buffering a whole member."""
    blocks = (
        {"archive": archive, **block}
        for batch in batches
        for archive, content in zip(batch["archive"].to_pylist(), batch["content"])
        for block in _archive_blocks(content.as_py(), names, block_characters)
    )
    while block_batch := list(islice(blocks, _BLOCKS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(block_batch, BLOCK_SCHEMA)


def _archive_blocks(
    content: bytes, names: Collection[str], size: int
) -> Iterator[dict]:
    """Yield the blocks of the named members, then a status row with the error, if any."""
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for index, entry in enumerate(archive.infolist()):
                if entry.filename.rpartition("/")[2] in names:
                    with archive.open(entry) as member:
                        for block in _member_blocks(member, size):
                            yield {
                                "member_no": index,
                                "member": entry.filename,
                                **block,
                            }
    except _CORRUPT_ARCHIVE_ERRORS as error:
        yield {"error": str(error) or type(error).__name__}
    else:
        yield {"error": None}


def _member_blocks(member: io.BufferedIOBase, size: int) -> Iterator[dict]:
    """Yield a member's non-blank lines in blocks, always at least one so the header is emitted."""
    reader = io.TextIOWrapper(
        member, encoding="utf-8-sig", errors="replace", newline="\n"
    )
    header = reader.readline().rstrip("\r\n")
    record_offset = 0
    while True:
        chunk = reader.read(size) + reader.readline()
        records = _BLANK_LINE.sub("", "\n" + chunk.replace("\r\n", "\n"))
        record_count = records.count("\n")
        yield {
            "header": header,
            "records_before": record_offset,
            "records": records[1:] or None,
            "record_count": record_count,
        }
        if len(chunk) < size:
            return
        record_offset += record_count


def write_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    """Write (name, content) rows as files and yield their names.

    Writes are idempotent: a retried task overwrites each file with the same content.
    """
    # Hadoop URIs are unescaped and use the s3a scheme where PyArrow expects s3.
    uri = quote(re.sub("^s3a:", "s3:", folder), safe=":/@")
    filesystem, base_path = fs.FileSystem.from_uri(
        folder if folder.startswith("/") else uri
    )
    filesystem.create_dir(base_path)
    for batch in batches:
        for name, content in zip(batch["name"], batch["content"]):
            temp_path = f"{base_path}/_draft-{uuid4().hex}"
            with filesystem.open_output_stream(temp_path) as stream:
                stream.write(content.as_buffer())
            filesystem.move(temp_path, f"{base_path}/{name.as_py()}")
        yield batch.select(["name"])
