"""Bit-sliced Hamming distance comparison of 64-bit fingerprints within a single task.

Fingerprints are transposed into bit planes in blocks of 64: word `planes[bit, block]` holds that
bit of each fingerprint in the block, one per lane. A few bitwise operations update 64 distances.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reeltally.operators.union_find import union_components

BITS = 64
_ALL_LANES_MASK = np.uint64((1 << BITS) - 1)
_BITS_BETWEEN_CHECKS = 8


def unpack_bits(values: np.ndarray) -> np.ndarray:
    """Unpack each value into a row of 64 bits, least significant bit first."""
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(-1, BITS)


def pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, least significant bit first."""
    return np.ascontiguousarray(np.packbits(bits, axis=-1, bitorder="little")).view(
        np.uint64
    )


def link_buckets(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect fingerprints within `radius` in each bucket, at most one per row.

    Rows have a `mask` and a `fingerprint`. A bucket is a run of consecutive rows with the same mask
    and masked fingerprint. Only the last bucket of each batch is buffered for the next batch.
    """
    buffered = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [buffered, [batch["mask"].to_numpy(), batch["fingerprint"].to_numpy()]]
        )
        last_start = _bucket_starts(*rows)[-1]
        yield _find_spanning_edges(*rows[:, :last_start], radius)
        buffered = rows[:, last_start:]
    yield _find_spanning_edges(*buffered, radius)


def _bucket_starts(masks: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    is_boundary = (np.diff(masks) != 0) | (np.diff(masks & fingerprints) != 0)
    return np.append(0, np.flatnonzero(is_boundary) + 1)


def _find_spanning_edges(
    masks: np.ndarray, fingerprints: np.ndarray, radius: int
) -> pa.RecordBatch:
    boundaries = np.append(_bucket_starts(masks, fingerprints), len(fingerprints))
    bucket_ends = np.repeat(boundaries[1:], np.diff(boundaries))
    roots = np.arange(len(fingerprints))
    for queries, matches in _find_pairs_within_radius(
        fingerprints.view(np.uint64), bucket_ends, radius
    ):
        roots = union_components(roots, queries, matches)
    has_edge = fingerprints != fingerprints[roots]
    return pa.record_batch(
        {"a": fingerprints[has_edge], "b": fingerprints[roots[has_edge]]}
    )


def _find_pairs_within_radius(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare each row with the later rows in its bucket. All rows advance one block per step."""
    planes = pack_bits(
        unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % BITS))).T
    )
    queries = np.arange(len(fingerprints))
    cursors = queries + 1
    while (pending := cursors < bucket_ends[queries]).any():
        queries = queries[pending]
        cursors = cursors[pending]
        blocks = cursors // BITS
        skip_low = (cursors % BITS).astype(np.uint64)
        cursors = (blocks + 1) * BITS
        skip_high = np.maximum(cursors - bucket_ends[queries], 0).astype(np.uint64)
        lanes = (_ALL_LANES_MASK << skip_low) & (_ALL_LANES_MASK >> skip_high)
        matched, lanes = _find_lanes_within_radius(
            planes, fingerprints[queries], blocks, lanes, radius
        )
        hits, lane = np.nonzero(unpack_bits(lanes))
        yield queries[matched[hits]], blocks[matched[hits]] * BITS + lane


def _find_lanes_within_radius(
    planes: np.ndarray,
    fingerprints: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and lane masks of fingerprint-block pairs with a match within `radius`.

    Distance counters are also bit-sliced, with one word per binary digit. They are initialized
    to overflow exactly when a distance exceeds the radius, which clears that lane.
    """
    num_digits = max(radius.bit_length(), 1)
    bias = (1 << num_digits) - 1 - radius
    counters = np.zeros((num_digits, len(fingerprints)), np.uint64)
    counters[[digit for digit in range(num_digits) if bias >> digit & 1]] = (
        _ALL_LANES_MASK
    )
    indices = np.arange(len(fingerprints))
    for bit in range(0, BITS, 2):
        low_diff, high_diff = (
            planes[i, blocks] ^ -(fingerprints >> i & 1) for i in (bit, bit + 1)
        )
        # A carry-save adder adds two planes to the lowest digit and produces a single carry.
        parity = low_diff ^ high_diff
        carry = (low_diff & high_diff) | (parity & counters[0])
        counters[0] ^= parity
        for digit in range(1, num_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if (bit + 2) % _BITS_BETWEEN_CHECKS == 0:
            active = np.flatnonzero(lanes)
            indices, fingerprints, blocks, lanes = (
                indices[active],
                fingerprints[active],
                blocks[active],
                lanes[active],
            )
            counters = counters[:, active]
            if not len(active):
                break
    return indices, lanes
