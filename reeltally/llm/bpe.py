"""Byte-level BPE encoding and decoding with a given vocabulary of ranked tokens.

Each task encodes its documents in size-bounded batches and merges each distinct piece only once
per batch (see `merge_trees`). The vocabulary is broadcast, and no shuffle is required.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltally.llm.expressions import or_empty
from reeltally.llm.merge_trees import BpeMerger
from reeltally.llm.pieces import PreTokenizer, split_into_chunks

# Token bytes indexed by rank, with None for unused ranks.
Vocabulary = list[bytes | None]

_BATCH_BYTES = 8 << 20


def load_vocabulary(file_name: str, folder: str | None = None) -> Vocabulary:
    """Load a `.tiktoken` rank file from `folder`, which defaults to `$TOKENIZER_DIR`."""
    with open(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name), "rb"
    ) as file:
        entries = [line.split() for line in file if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in entries}
    if sum(len(token) == 1 for token in set(tokens.values())) < 256:
        raise ValueError(f"{file_name} does not rank all 256 bytes.")
    return [tokens.get(rank) for rank in range(max(tokens) + 1)]


def encode(
    docs: DataFrame, vocabulary: Vocabulary, round_trip: bool = False
) -> DataFrame:
    """Return the `doc_id` and untruncated `token_ids` of every row, including duplicates.

    Each pre-tokenized piece (see `pieces`) is merged independently, with no special tokens. Null or
    empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD. If `round_trip` is set,
    the ids are also decoded into a binary `decoded` column in the same pass.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    pre_tokenizer = PreTokenizer()

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = BpeMerger(broadcast_vocab.value)
        tokens = pa.array(broadcast_vocab.value, pa.binary())
        for batch in _split_batches(batches):
            ids = encode_texts(batch["text"], pre_tokenizer, merger)
            columns = {"doc_id": batch["doc_id"], "token_ids": ids}
            if round_trip:
                columns["decoded"] = decode_ids(ids, tokens)
            yield pa.record_batch(columns)

    text = F.make_valid_utf8(or_empty()).cast("binary")
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    schema = "doc_id long, token_ids array<int>" + (
        ", decoded binary" if round_trip else ""
    )
    return texts.mapInArrow(encode_batches, schema)


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column; null for a null list or an unknown id."""
    broadcast_vocab = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decode_ids(ids, pa.array(broadcast_vocab.value, pa.binary()))

    return encoded_df.withColumn(
        "decoded", F.arrow_udf(decode_batch, "binary")("token_ids")
    )


def encode_texts(
    texts: pa.Array, pre_tokenizer: PreTokenizer, merger: BpeMerger
) -> pa.ListArray:
    """Encode UTF-8 texts as token ids, processing each distinct chunk and piece only once."""
    chunks = split_into_chunks(texts.cast(pa.binary()))
    distinct_chunks = chunks.values.dictionary_encode()
    pieces = pre_tokenizer.split(distinct_chunks.dictionary)
    distinct_pieces = pieces.values.dictionary_encode()
    piece_ids = merger.merge(distinct_pieces.dictionary).take(distinct_pieces.indices)
    chunk_ids = _concatenate_lists(piece_ids, pieces.offsets).take(
        distinct_chunks.indices
    )
    return _concatenate_lists(chunk_ids, chunks.offsets)


def decode_ids(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.BinaryArray:
    """Decode each list of ids by concatenating the bytes of its tokens."""
    in_range = pc.and_(
        pc.greater_equal(ids.values, 0), pc.less(ids.values, len(tokens))
    )
    parts = pa.ListArray.from_arrays(
        ids.offsets, tokens.take(pc.if_else(in_range, ids.values, None))
    )
    return pc.if_else(ids.is_valid(), pc.binary_join(parts, b""), None)


def _split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into similarly sized slices of a few MB of text, never splitting a document."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 1)
        if len(ends):
            num_slices = -(-ends[-1] // _BATCH_BYTES)
            boundaries = np.searchsorted(
                ends, np.arange(num_slices + 1) * ends[-1] // num_slices, side="right"
            )
            yield from (
                batch[start:end]
                for start, end in pairwise(np.unique(boundaries).tolist())
            )


def _concatenate_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)
