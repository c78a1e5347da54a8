"""Byte-pair encoding (BPE) merges using a segment tree over byte positions.

Leaf `p` stores the rank of merging the token starting at byte `p` with the next active token, with
`p` packed into its low bits. Internal nodes store minima, so the root is always the leftmost pair
with the lowest rank. A merge updates three leaves: those of the pair's left and right tokens and of
the preceding active token. A piece of `n` bytes therefore takes `O(n log n)` steps.
"""

from __future__ import annotations

from array import array

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Sentinel rank for a pair not in the vocabulary. Also marks positions where no token starts.
_NO_RANK = (1 << 31) - 1
_POSITION_MASK = (1 << 32) - 1

_MAX_LOCKSTEP_WIDTH = 256
_LEAVES_PER_BATCH = 1 << 16


class BpeMerger:
    """Encodes byte sequences as BPE tokens. A token's id and rank are its index in `tokens`."""

    def __init__(self, tokens: list[bytes | None]) -> None:
        self._ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self._tokens = pa.array(tokens, pa.binary())
        self._byte_ids = np.array([self._ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            self._ranks[token[:split]] << 32 | self._ranks[token[split:]]: rank
            for token, rank in self._ranks.items()
            for split in range(1, len(token))
            if token[:split] in self._ranks and token[split:] in self._ranks
        }
        self._pairs = pd.Index(list(pair_ranks), dtype=np.int64)
        self._pair_ranks = np.array([*pair_ranks.values(), _NO_RANK])

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids for each piece. A piece already in the vocabulary is not split."""
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_RANK).to_numpy()
        lengths = pc.binary_length(pieces).to_numpy()
        # Each tree is wider than its piece, so the last token is always followed by an empty leaf.
        widths = np.where(
            vocab_ids == _NO_RANK, 1 << np.frexp(lengths)[1].astype(np.int64), 0
        )
        counts = [np.ones(np.sum(widths == 0), np.int64)]
        ids = [vocab_ids[widths == 0]]
        for width in np.unique(widths[widths > 0]).tolist():
            group = pieces.filter(widths == width)
            if width > _MAX_LOCKSTEP_WIDTH:
                merged = [self._merge_alone(piece.as_py(), width) for piece in group]
                counts.append([len(tokens) for tokens in merged])
                ids += merged
                continue
            batch_size = _LEAVES_PER_BATCH // width
            for start in range(0, len(group), batch_size):
                tokens = self._merge_in_lockstep(
                    group[start : start + batch_size], width
                )
                counts.append(np.sum(tokens != _NO_RANK, axis=1))
                ids.append(tokens[tokens != _NO_RANK])
        offsets = np.append(0, np.cumsum(np.concatenate(counts))).astype(np.int32)
        ids_by_width = pa.ListArray.from_arrays(
            offsets, np.concatenate(ids).astype(np.int32)
        )
        return ids_by_width.take(np.argsort(np.argsort(widths, kind="stable")))

    def _merge_alone(self, piece: bytes, width: int) -> list[int]:
        """Encode one long piece. `ends[p]` is the end of the token starting at `p` (0 if none)."""
        size, get_rank = len(piece), self._ranks.get
        ends = array("i", range(1, size + 2))
        prev_starts = array("i", range(-1, size + 1))
        tree = array("q", [_NO_RANK << 32]) * (2 * width)

        def update_leaf(start: int) -> None:
            has_next = 0 < ends[start] < size
            rank = (
                get_rank(piece[start : ends[ends[start]]], _NO_RANK)
                if has_next
                else _NO_RANK
            )
            node, value = width + start, rank << 32 | start
            while node and tree[node] != value:
                tree[node] = value
                node, value = node >> 1, min(value, tree[node ^ 1])

        for start in range(size):
            update_leaf(start)
        while tree[1] >> 32 != _NO_RANK:
            start = tree[1] & _POSITION_MASK
            right_start = ends[start]
            ends[start], ends[right_start] = ends[right_start], 0
            prev_starts[ends[start]] = start
            for position in (right_start, start, max(prev_starts[start], 0)):
                update_leaf(position)
        return [
            get_rank(piece[start : ends[start]]) for start in range(size) if ends[start]
        ]

    def _merge_in_lockstep(self, pieces: pa.BinaryArray, width: int) -> np.ndarray:
        """Encode a batch of short pieces and return the token id at each position.

        Each vectorized step applies one merge per piece. The pieces share one array-backed tree,
        with `width` contiguous leaves each. Their subtree roots start at node `len(pieces)`.
        """
        num_pieces = len(pieces)
        num_leaves = len(pieces) * width
        byte_mask = np.arange(width) < pc.binary_length(pieces).to_numpy()[:, None]
        tokens = np.full(num_leaves, _NO_RANK)
        tokens[byte_mask.ravel()] = self._byte_ids[offsets_and_bytes(pieces)[1]]
        positions = np.arange(num_leaves)
        ends = np.roll(positions, -1)
        prev_starts = np.roll(positions, 1)

        def compute_leaves(starts: np.ndarray) -> np.ndarray:
            pair_indices = self._pairs.get_indexer(
                tokens[starts] << 32 | tokens[ends[starts]]
            )
            return self._pair_ranks[pair_indices] << 32 | starts

        tree = np.tile(compute_leaves(positions), 2)
        levels = range(1, width.bit_length())
        for level in levels:
            level_start = num_leaves >> level
            children = tree[2 * level_start : 4 * level_start]
            tree[level_start : 2 * level_start] = np.minimum(
                children[::2], children[1::2]
            )

        roots = np.arange(num_pieces, 2 * num_pieces)
        while len(roots := roots[tree[roots] >> 32 != _NO_RANK]):
            starts = tree[roots] & _POSITION_MASK
            right_starts = ends[starts]
            tokens[starts], tokens[right_starts] = tree[roots] >> 32, _NO_RANK
            ends[starts] = ends[right_starts]
            prev_starts[ends[starts]] = starts
            changed = np.concatenate([right_starts, starts, prev_starts[starts]])
            nodes = num_leaves + changed
            tree[nodes] = compute_leaves(changed)
            for _ in levels:
                minima = np.minimum(tree[nodes], tree[nodes ^ 1])
                nodes >>= 1
                tree[nodes] = minima
        return tokens.reshape(num_pieces, width)


def offsets_and_bytes(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-based value offsets, including the final end offset, and a view of the bytes."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )
