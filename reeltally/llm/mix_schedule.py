"""Assign source blocks to the slots of each output shard.

The schedule is a deterministic function of the source sizes, the quotas and a seed, so any task can
compute or recompute any part of it without a table of shuffled indices.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

# Shards sample from their section's share of the quotas, so sections are independent of each other.
_SHARDS_PER_SECTION = 32

_FEISTEL_ROUNDS = 6
# The multipliers of the SplitMix64 finaliser.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

SLOT_COLUMNS = ("shard", "slot", "stream", "epoch", "block", "length")


@dataclass(frozen=True)
class MixSchedule:
    """Block sampling schedule, given available (`sizes`) and target (`quotas`) tokens per stream.

    Each source stream's draws are numbered and cover all its blocks once per epoch: full blocks in
    a new pseudorandom order, then any trailing partial block. The final draw is truncated to fit
    the quota.
    """

    sizes: list[int]
    quotas: list[int]
    block_tokens: int
    shard_blocks: int
    seed: int

    def draws(self) -> list[int]:
        """Return the total number of blocks drawn from each stream."""
        epochs = (
            divmod(quota, max(size, 1)) for size, quota in zip(self.sizes, self.quotas)
        )
        return [
            full_epochs * self._blocks(size) + self._blocks(remainder)
            for size, (full_epochs, remainder) in zip(self.sizes, epochs)
        ]

    def sections(self) -> int:
        return -(-sum(self.draws()) // (self.shard_blocks * _SHARDS_PER_SECTION))

    def slots(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield slot assignments, one batch per shard, for the section ids in `batches`."""
        for batch in batches:
            for section in batch[0].to_pylist():
                offsets, ends = self._draws_of(section)
                shard = section * _SHARDS_PER_SECTION
                while (offsets < ends).any():
                    rng = np.random.default_rng([self.seed, shard])
                    counts = draw_counts(ends - offsets, self.shard_blocks, rng)
                    yield self._shard(shard, offsets, counts, rng)
                    offsets, shard = offsets + counts, shard + 1

    def _blocks(self, num_tokens: int) -> int:
        return -(-num_tokens // self.block_tokens)

    def _draws_of(self, section: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each stream's start and end draw for a section, using proportional bisection."""
        low, high = 0, self.sections()
        ends = np.array(self.draws())
        starts = np.zeros_like(ends)
        while high - low > 1:
            middle = (low + high) // 2
            left_slots = (middle - low) * _SHARDS_PER_SECTION * self.shard_blocks
            prefix_sums = list(accumulate((ends - starts).tolist(), initial=0))
            splits = starts + np.diff(
                [total * left_slots // prefix_sums[-1] for total in prefix_sums]
            )
            if section < middle:
                high, ends = middle, splits
            else:
                low, starts = middle, splits
        return starts, ends

    def _shard(
        self,
        shard: int,
        offsets: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator,
    ) -> pa.RecordBatch:
        parts = [
            self._resolve(stream, offsets[stream] + np.arange(counts[stream]))
            for stream in np.flatnonzero(counts)
        ]
        slots = rng.permutation(counts.sum())
        return pa.record_batch(
            [np.full_like(slots, shard), slots, *np.hstack(parts)], SLOT_COLUMNS
        )

    def _resolve(self, stream: int, draws: np.ndarray) -> np.ndarray:
        """Return the stream, epoch, block and length for each of the given draw indices."""
        size = self.sizes[stream]
        epochs, blocks = np.divmod(draws, self._blocks(size))
        remaining = (
            np.minimum(size, self.quotas[stream] - epochs * size)
            - blocks * self.block_tokens
        )
        num_full_blocks = size // self.block_tokens
        for epoch in np.unique(epochs):
            mask = (epochs == epoch) & (blocks < num_full_blocks)
            blocks[mask] = permute(
                blocks[mask], num_full_blocks, [self.seed, stream, epoch]
            )
        lengths = np.minimum(remaining, self.block_tokens)
        return np.stack([np.full_like(draws, stream), epochs, blocks, lengths])


def draw_counts(
    remaining: np.ndarray, num_slots: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample multinomial counts weighted by and capped at `remaining`, resampling any excess."""
    counts = np.zeros_like(remaining)
    while unfilled := min(num_slots, remaining.sum()) - counts.sum():
        available = remaining - counts
        counts += np.minimum(
            rng.multinomial(unfilled, available / available.sum()), available
        )
    return counts


def permute(indices: np.ndarray, size: int, key: list[int]) -> np.ndarray:
    """Map `indices` through a keyed permutation of `range(size)`.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range results
    are permuted again until they are in range (cycle walking).
    """
    half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
    mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.random.SeedSequence(key).generate_state(_FEISTEL_ROUNDS, np.uint64)
    permuted = indices.astype(np.uint64)
    pending = np.ones(len(indices), bool)
    while pending.any():
        left = permuted[pending] >> half_bits
        right = permuted[pending] & mask
        for round_key in round_keys:
            hashed = right + round_key
            for multiplier in _HASH_MULTIPLIERS:
                hashed = (hashed ^ hashed >> 30) * multiplier
            left, right = right, left ^ hashed >> (64 - half_bits)
        permuted[pending] = left << half_bits | right
        pending = permuted >= size
    return permuted.astype(np.int64)
