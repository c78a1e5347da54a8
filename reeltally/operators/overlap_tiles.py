"""Count shared members within one tile of the sparse matrix product in `overlap`.

This code runs on executors and imports only `bundle_rows` from the library.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from reeltally.operators.bundle_rows import compress, decompress, coalesce_batches

# Number of additions per chunk, which bounds a task's memory usage.
_STRIP = 1 << 18


def pack_block(bundles: pa.Table) -> Iterator[pa.RecordBatch]:
    """Pack a block's `entries` and `sets` bundles into one row, skipping blocks with no entries.

    The row contains the sets sorted by id and an inverted index from each member to its sets.
    """
    if bundles["entries"].null_count == len(bundles):
        return
    entries, sets = (
        decompress(*bundles[name].drop_null()) for name in ("entries", "sets")
    )
    sets = sets.sort_by("id")
    ids = sets["id"].to_numpy()
    sizes = sets["size"].to_numpy()
    member = entries["member"].to_numpy()
    unique_members, lengths = np.unique(member, return_counts=True)
    postings = np.searchsorted(ids, entries["id"].to_numpy()).astype(np.int32)[
        np.argsort(member)
    ]
    yield pa.record_batch(
        {
            "block": [bundles["block"][0]],
            "id": [ids],
            "smallest": [sizes.min()],
            "largest": [sizes.max()],
            "sets": [compress(sets.select(["size", "busy"]))],
            "members": [
                compress(pa.table({"member": unique_members, "length": lengths}))
            ],
            "listed": [compress(pa.table({"set": postings}))],
        }
    )


class _Sets:
    """A tile's anchor or partner sets, decoded from the output of `pack_block`."""

    def __init__(self, tile: pa.StructScalar, role: str) -> None:
        self.ids = tile[f"{role}_id"].values.to_numpy()
        self.sizes, self.busy, self.members, self.lengths, self.listed = (
            column.to_numpy()
            for name in ("sets", "members", "listed")
            for column in decompress(tile[f"{role}_{name}"]).columns
        )


def count_tile(
    tile: pa.StructScalar,
    min_shared: int,
    min_similarity: float,
    top: int | None,
    spanning: bool,
) -> Iterator[pa.RecordBatch]:
    """Compute a tile's sparse anchor-partner product and yield pairs that meet the thresholds."""
    anchors = _Sets(tile, "anchor")
    partners = _Sets(tile, "partner")
    min_counts = min_shared - np.bitwise_count(anchors.busy).astype(int)
    for anchor, partner, counts in _strips(anchors, partners, min_counts):
        shared = counts + np.bitwise_count(
            anchors.busy[anchor] & partners.busy[partner]
        )
        similarity = shared / (anchors.sizes[anchor] + partners.sizes[partner] - shared)
        pairs = {
            "anchor": anchors.ids[anchor],
            "partner": partners.ids[partner],
            "shared": shared,
            "similarity": similarity,
        }
        not_self = pairs["anchor"] != pairs["partner"]
        indices = np.flatnonzero(
            not_self & (shared >= min_shared) & (similarity >= min_similarity)
        )
        if top is not None:
            indices = indices[_top_k_indices(anchor[indices], similarity[indices], top)]
        if spanning:
            indices = indices[_spanning_edge_indices(anchor[indices], partner[indices])]
        if len(indices):
            yield pa.record_batch(
                {name: values[indices] for name, values in pairs.items()}
            )


def top_pairs(pairs: Iterable[pa.RecordBatch], top: int) -> Iterator[pa.RecordBatch]:
    """Yield each anchor's `top` most similar partners across tiles, breaking ties by lowest id."""
    best = None
    for table in coalesce_batches(pairs):
        merged = (table if best is None else pa.concat_tables([best, table])).sort_by(
            "partner"
        )
        best = merged.take(
            _top_k_indices(
                merged["anchor"].to_numpy(), merged["similarity"].to_numpy(), top
            )
        )
    if best is not None:
        yield from best.to_batches(_STRIP)


def _strips(
    anchors: _Sets, partners: _Sets, min_counts: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of sorted (anchor, partner, count) cells that meet the per-anchor minimum."""
    anchor, member_idx = _matches(anchors, partners)
    if not len(member_idx):
        return
    lengths = partners.lengths[member_idx]
    end_offsets = np.cumsum(partners.lengths)[member_idx]

    chunk_by_anchor = np.cumsum(np.bincount(anchor, lengths)) // _STRIP
    boundaries = np.flatnonzero(np.diff(chunk_by_anchor[anchor])) + 1
    num_partners = len(partners.ids)
    for chunk in map(slice, [0, *boundaries], [*boundaries, None]):
        # Concatenate the chunk's partner posting lists, tagging each entry with its anchor.
        offsets = np.cumsum(lengths[chunk])
        indices = np.repeat(end_offsets[chunk] - offsets, lengths[chunk]) + np.arange(
            offsets[-1]
        )
        cells = (
            np.repeat(anchor[chunk] * num_partners, lengths[chunk])
            + partners.listed[indices]
        )
        cells, counts = np.unique(cells, return_counts=True)
        qualifying = np.flatnonzero(counts >= min_counts[cells // num_partners])
        yield *np.divmod(cells[qualifying], num_partners), counts[qualifying]


def _matches(anchors: _Sets, partners: _Sets) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted (anchor index, index into `partners.members`) for members on both sides."""
    idx = np.minimum(
        np.searchsorted(partners.members, anchors.members), len(partners.members) - 1
    )
    is_match = partners.members[idx] == anchors.members
    matches = (
        anchors.listed[np.repeat(is_match, anchors.lengths)].astype(np.int64) << 32
    )
    matches |= np.repeat(idx[is_match], anchors.lengths[is_match])
    matches.sort()
    return matches >> 32, matches & 0xFFFFFFFF


def _top_k_indices(groups: np.ndarray, scores: np.ndarray, top: int) -> np.ndarray:
    """Return the indices of each group's `top` highest scores, breaking ties by lowest index."""
    order = np.lexsort((-scores, groups))
    rank = np.arange(len(order)) - np.searchsorted(groups[order], groups[order])
    return order[rank < top]


def _spanning_edge_indices(anchor: np.ndarray, partner: np.ndarray) -> np.ndarray:
    """Return the indices of a subset of edges that preserves the connected components.

    Each node keeps its first edge, which connects it to a hub. Of the remaining edges, only one per
    pair of hubs is needed.
    """
    _, anchor_edges, anchor_inverse = np.unique(
        anchor, return_index=True, return_inverse=True
    )
    _, partner_edges, partner_inverse = np.unique(
        partner, return_index=True, return_inverse=True
    )
    anchor_hub = partner_inverse[anchor_edges][anchor_inverse]
    partner_hub = anchor_hub[partner_edges][partner_inverse]
    _, hub_edges = np.unique(
        anchor_hub * len(partner_edges) + partner_hub, return_index=True
    )
    return np.unique(np.concatenate([anchor_edges, partner_edges, hub_edges]))
