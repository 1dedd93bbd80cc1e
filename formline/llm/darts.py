"""Weighted shingle sets for texts and their DartMinHash signatures (Christiani, 2020).

Each shingle defines a region whose height is its weight and which is unbounded along the rank axis. Darts are points
sampled from a Poisson process seeded only by the shingle, and each is hashed to one signature coordinate. A coordinate
stores the minimum-rank dart that falls inside any of the set's regions. The probability that two sets agree on a
coordinate equals their weighted Jaccard similarity.

Darts are generated in unit-area cells, strip by strip along the rank axis, until every coordinate is filled. For ``n``
shingles and ``k`` coordinates this takes about ``n + k log k`` darts, versus ``n k`` hashes for classic MinHash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from formline.llm.ragged import Ragged, local_indices
from formline.llm.words import WHITE_SPACE, combine_hashes, word_hashes

# A dart is encoded as its strip index followed by this many random bits, so darts sort by rank.
_RANDOM_BITS = 44
_NO_DART = np.iinfo(np.uint64).max

# Inverse CDF lookup table for Poisson(1): maps a uniform 16-bit value to the number of darts in a cell.
_DARTS_PER_CELL = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)


@dataclass(frozen=True)
class WeightedSets:
    """Distinct shingle hashes and their weights for a batch of texts, in ascending hash order within each text."""

    shingles: Ragged
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(
            self.shingles.row_numbers(), self.weights, len(self.shingles)
        )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build each text's shingles of ``shingle_size`` lowercased words, weighted by ``1 + ln(occurrences)``.

    A shorter or empty text produces a single shingle containing all of its words.
    """
    words = word_hashes(texts, WHITE_SPACE)
    padding = np.maximum(shingle_size - words.lengths, 0)
    padded = np.insert(words.values, np.repeat(words.offsets[1:], padding), 0)
    hashes = np.zeros(len(padded) - shingle_size + 1, np.uint64)
    for offset in range(shingle_size):
        hashes = combine_hashes(hashes, padded[offset : offset + len(hashes)])
    ends = np.cumsum(words.lengths + padding)
    bounds = zip(ends - words.lengths - padding, ends - shingle_size + 1, strict=True)
    distinct, counts = zip(
        *(np.unique(hashes[start:stop], return_counts=True) for start, stop in bounds),
        strict=True
    )
    shingles = Ragged.from_lengths(
        np.concatenate(distinct), [len(row) for row in distinct]
    )
    return WeightedSets(shingles, 1 + np.log(np.concatenate(counts)))


def weighted_jaccard(left: WeightedSets, right: WeightedSets) -> np.ndarray:
    """Compute the exact weighted Jaccard similarity between corresponding sets in ``left`` and ``right``."""
    left_keys, right_keys = (
        combine_hashes(side.shingles.values, side.shingles.row_numbers())
        for side in (left, right)
    )
    _, left_indices, right_indices = np.intersect1d(
        left_keys, right_keys, assume_unique=True, return_indices=True
    )
    min_weights = np.minimum(left.weights[left_indices], right.weights[right_indices])
    intersection = np.bincount(
        left.shingles.row_numbers()[left_indices], min_weights, len(left.shingles)
    )
    return intersection / (left.totals() + right.totals() - intersection)


def dart_signatures(sets: WeightedSets, n_hashes: int) -> np.ndarray:
    """Return one signature per set, holding the minimum-rank dart for each of ``n_hashes`` coordinates.

    Each region is split into unit-height lanes. A dart in the top lane is rejected if its height exceeds the weight.
    """
    lane_counts = np.ceil(sets.weights).astype(np.int64)
    lane_offsets = local_indices(lane_counts)
    lane_hashes = combine_hashes(
        np.repeat(sets.shingles.values, lane_counts), lane_offsets
    )
    height_limits = np.repeat(sets.weights, lane_counts) - lane_offsets
    set_indices = np.repeat(sets.shingles.row_numbers(), lane_counts)

    signatures = np.full((len(sets.shingles), n_hashes), _NO_DART, np.uint64)
    total_weights = sets.totals()
    strips_done = np.zeros(len(signatures), np.int64)
    darts_needed = np.full(len(signatures), n_hashes * (math.log(n_hashes) + 1))
    while len(lane_hashes):
        new_strips = np.ceil(darts_needed / total_weights).astype(np.int64)
        cell_to_lane = np.repeat(np.arange(len(lane_hashes)), new_strips[set_indices])
        strips = strips_done[set_indices][cell_to_lane] + local_indices(
            new_strips[set_indices]
        )
        dart_to_cell, ranks, random_bits = _generate_darts(
            combine_hashes(lane_hashes[cell_to_lane], strips), strips
        )
        dart_to_lane = cell_to_lane[dart_to_cell]
        ranks[(random_bits >> 32) / 2**32 >= height_limits[dart_to_lane]] = _NO_DART
        coordinates = ((random_bits & 0xFFFFFFFF) * n_hashes >> 32).view(np.int64)
        np.minimum.at(
            signatures.reshape(-1),
            set_indices[dart_to_lane] * n_hashes + coordinates,
            ranks,
        )

        strips_done += new_strips
        darts_needed = (signatures == _NO_DART).any(axis=1) * 2 * n_hashes
        pending = np.flatnonzero(darts_needed[set_indices])
        lane_hashes = lane_hashes[pending]
        height_limits = height_limits[pending]
        set_indices = set_indices[pending]
    return signatures


def band_hashes(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each signature's ``n_bands`` equal-sized LSH bands to bigints, seeded by band index to keep bands disjoint."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    hashes = np.tile(np.arange(n_bands, dtype=np.uint64), (len(signatures), 1))
    for row in range(bands.shape[2]):
        hashes = combine_hashes(hashes, bands[:, :, row])
    return hashes.view(np.int64)


def _generate_darts(
    cell_hashes: np.ndarray, strips: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell index, rank and 64 random bits (for height and coordinate) of each dart in the given cells."""
    counts = _DARTS_PER_CELL[(cell_hashes >> 48).view(np.int64)].astype(np.int64)
    dart_to_cell = np.repeat(np.arange(len(cell_hashes)), counts)
    dart_hashes = combine_hashes(cell_hashes[dart_to_cell], local_indices(counts))
    ranks = strips[dart_to_cell].view(np.uint64) << _RANDOM_BITS | dart_hashes >> (
        64 - _RANDOM_BITS
    )
    return dart_to_cell, ranks, combine_hashes(dart_hashes, 0)
