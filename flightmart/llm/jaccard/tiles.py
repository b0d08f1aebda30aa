"""Filter and verify candidate pairs within one tile of the Jaccard join.

A tile contains the sets of one or two blocks, each with its ``size`` and its shared ``shingles``
sorted by ascending frequency. A two-block tile only produces cross-block pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightmart.llm.jaccard.threshold import Threshold
from flightmart.llm.words import slice_by_size

LINKS_SCHEMA = "set_id bigint, leader bigint, links bigint"
PAIRS_SCHEMA = (
    "doc_id bigint, other_id bigint, shared_shingles bigint, similarity double"
)

_ELEMENTS_AT_ONCE = 2**19


def links(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Return the minimum set id of each matched set's tile-local component, and how many documents the set matches."""
    tile = tile.sort_by("set_id")
    x, y, _ = _Tile(tile, threshold).similar_pairs()
    set_ids = tile["set_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    match_counts = np.zeros(len(tile), np.int64)
    np.add.at(match_counts, x, copies[y])
    np.add.at(match_counts, y, copies[x])

    parent = np.arange(len(tile))
    while (parent[x] != parent[y]).any():
        np.minimum.at(
            parent, np.maximum(parent[x], parent[y]), np.minimum(parent[x], parent[y])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    matched = match_counts > 0
    return pa.table(
        {
            "set_id": set_ids[matched],
            "leader": set_ids[parent[matched]],
            "links": match_counts[matched],
        }
    )


def pairs(tile: pa.Table, threshold: Threshold) -> pa.Table:
    """Return all pairs that meet the threshold, with the smaller document id first."""
    tile = tile.sort_by("doc_id")
    x, y, overlap = _Tile(tile, threshold).similar_pairs()
    sizes = tile["size"].to_numpy()
    return pa.table(
        {
            "doc_id": tile["doc_id"].take(np.minimum(x, y)),
            "other_id": tile["doc_id"].take(np.maximum(x, y)),
            "shared_shingles": overlap,
            "similarity": overlap / (sizes[x] + sizes[y] - overlap),
        }
    )


class _Tile:
    """A tile's sets flattened into one shingle array. A *position* is an index into that array."""

    def __init__(self, tile: pa.Table, threshold: Threshold) -> None:
        self.threshold = threshold
        self.size = tile["size"].to_numpy()
        self.block = tile["block"].to_numpy()
        lengths = pc.list_value_length(tile["shingles"]).to_numpy()
        self.owner = np.repeat(np.arange(len(tile)), lengths)
        self.rest = np.cumsum(lengths)[self.owner] - np.arange(len(self.owner))

        shingles, frequencies = (
            pc.list_flatten(tile[name]).to_numpy()
            for name in ("shingles", "frequencies")
        )
        _, first_positions, codes = np.unique(
            shingles, return_index=True, return_inverse=True
        )
        self.rank = np.argsort(np.argsort(frequencies[first_positions], kind="stable"))[
            codes
        ]
        self.cells = len(first_positions) // 64 + 1
        # Bit offsets into the bitmaps. They are ascending, so one binary search finds a shingle in any set.
        self.place = self.owner * self.cells * 64 + self.rank
        bitmaps = np.zeros(len(tile) * self.cells, np.uint64)
        np.add.at(
            bitmaps,
            self.place >> 6,
            np.uint64(1) << (self.place & 63).astype(np.uint64),
        )
        self.bitmaps = bitmaps.reshape(len(tile), self.cells)

    def similar_pairs(self) -> np.ndarray:
        """Return a (3, n) array of matching pairs: the larger set's index, the smaller set's index and the overlap."""
        sizes = self.size[self.owner]
        # The smaller set of a pair needs a shorter prefix, because the other set is at least as large.
        probes = np.flatnonzero(self.threshold.reached(self.rest, sizes))
        index = np.flatnonzero(self.threshold.links(self.rest, sizes, sizes))
        index = index[np.argsort(self.rank[index])]
        starts = np.searchsorted(self.rank[index], self.rank[probes])
        counts = np.searchsorted(self.rank[index], self.rank[probes], "right") - starts

        matches = []
        for set_slice in slice_by_size(
            np.bincount(self.owner[probes], counts).astype(np.int64), _ELEMENTS_AT_ONCE
        ):
            batch = slice(
                *np.searchsorted(self.owner[probes], [set_slice.start, set_slice.stop])
            )
            n_hits = counts[batch]
            postings = np.repeat(
                starts[batch] - np.cumsum(n_hits) + n_hits, n_hits
            ) + np.arange(n_hits.sum())
            x_pos, y_pos = self._candidates(
                np.repeat(probes[batch], n_hits), index[postings]
            )
            matches.append(self._verified(*self._pass_suffix_filter(x_pos, y_pos)))
        return np.concatenate(matches, axis=1)

    def _would_link(
        self, x: np.ndarray, y: np.ndarray, overlap: np.ndarray
    ) -> np.ndarray:
        return self.threshold.links(overlap, self.size[x], self.size[y])

    def _candidates(
        self, x_pos: np.ndarray, y_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Keep the first shingle match per set pair, then apply the ordering, block, length and positional filters."""
        first_match = np.full(len(self.size) ** 2, len(x_pos))
        np.minimum.at(
            first_match,
            self.owner[x_pos] * len(self.size) + self.owner[y_pos],
            np.arange(len(x_pos)),
        )
        first_match = first_match[first_match < len(x_pos)]
        x_pos = x_pos[first_match]
        y_pos = y_pos[first_match]

        x, y = self.owner[x_pos], self.owner[y_pos]
        is_ordered = (self.size[y] < self.size[x]) | (
            (self.size[y] == self.size[x]) & (y < x)
        )
        belongs_to_tile = (self.block[x] != self.block[y]) | (
            self.block.min() == self.block.max()
        )
        passes_length_filter = self.threshold.reached(self.size[y], self.size[x])
        passes_positional_filter = self._would_link(
            x, y, np.minimum(self.rest[x_pos], self.rest[y_pos])
        )
        is_candidate = (
            is_ordered
            & belongs_to_tile
            & passes_length_filter
            & passes_positional_filter
        )
        return x_pos[is_candidate], y_pos[is_candidate]

    def _pass_suffix_filter(
        self, x_pos: np.ndarray, y_pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune pairs whose maximum possible overlap falls short of the threshold.

        Both suffixes are split at the same three pivot shingles. The overlap of each pair of segments
        is at most the length of the shorter one.
        """
        x, y = self.owner[x_pos], self.owner[y_pos]
        y_splits = y_pos + self.rest[y_pos] * np.arange(5)[:, None] // 4
        pivots = x * self.cells * 64 + self.rank[y_splits[1:-1]]
        x_splits = np.vstack(
            [x_pos, np.searchsorted(self.place, pivots), x_pos + self.rest[x_pos]]
        )
        can_match = self._would_link(
            x,
            y,
            np.minimum(np.diff(x_splits, axis=0), np.diff(y_splits, axis=0)).sum(
                axis=0
            ),
        )
        return x[can_match], y[can_match]

    def _verified(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        overlap = np.concatenate(
            [
                np.bitwise_count(self.bitmaps[x[batch]] & self.bitmaps[y[batch]]).sum(
                    axis=1, dtype=np.int64
                )
                for batch in slice_by_size(
                    np.full(len(x), self.cells), _ELEMENTS_AT_ONCE
                )
            ]
        )
        return np.vstack([x, y, overlap])[:, self._would_link(x, y, overlap)]
