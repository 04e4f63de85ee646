"""A hierarchical index of 64-bit codes for Hamming search, based on Tang et al. (EDBT 2015).

Codes that are adjacent in Gray order share many bits. The index groups them into a tree in which
each node stores the bits common to all its descendants and not already stored by an ancestor. A
search accumulates Hamming distance as it descends and prunes subtrees that exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import concat_ranges, find_runs, start_offsets

FAN_OUT = 4
# Maximum number of (query, node) pairs that a search holds in memory at once.
_MAX_FRONTIER_SIZE = 1 << 19


def with_gray_rank(df: DataFrame, code_col: str) -> DataFrame:
    """Add ``gray_rank``, the code's position in the reflected Gray sequence as a signed integer."""
    df = df.withColumn("gray_rank", F.col(code_col))
    for shift in (1, 2, 4, 8, 16, 32):
        prefix_xor = F.col("gray_rank").bitwiseXOR(
            F.shiftrightunsigned("gray_rank", shift)
        )
        df = df.withColumn("gray_rank", prefix_xor)
    return df


def shared_bits(
    masks: np.ndarray, patterns: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask and pattern of the common bits in each run of masked patterns."""
    common_ones = np.bitwise_and.reduceat(patterns, starts)
    differing_bits = common_ones ^ np.bitwise_or.reduceat(patterns, starts)
    return np.bitwise_and.reduceat(masks, starts) & ~differing_bits, common_ones


@dataclass(frozen=True)
class _Level:
    """The nodes of one tree level, with the child range of each node in the parent level."""

    masks: np.ndarray
    patterns: np.ndarray
    first_child: np.ndarray
    children: np.ndarray


class GrayIndex:
    """A forest with one tree per Gray-ordered run of unsigned codes, with run lengths ``sizes``."""

    def __init__(self, codes: np.ndarray, sizes: np.ndarray) -> None:
        self._sizes, self._levels = sizes, []
        masks, patterns = ~np.zeros_like(codes), codes
        while sizes.max() > 1:
            first_child = np.flatnonzero(
                concat_ranges(np.zeros_like(sizes), sizes) % FAN_OUT == 0
            )
            child_counts = np.diff(first_child, append=len(masks))
            parent_masks, parent_patterns = shared_bits(masks, patterns, first_child)
            residual_masks = masks & ~np.repeat(parent_masks, child_counts)
            self._levels.insert(
                0, _Level(residual_masks, patterns, first_child, child_counts)
            )
            masks = parent_masks
            patterns = parent_patterns
            sizes = -(-sizes // FAN_OUT)
        self._levels.insert(0, _Level(masks, patterns, start_offsets(sizes), sizes))

    def search(
        self, queries: np.ndarray, tree_ids: np.ndarray, radius: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of (query, code) pairs within the radius in each query's tree."""
        for start, size in zip(
            *find_runs(np.cumsum(self._sizes[tree_ids]) // _MAX_FRONTIER_SIZE)
        ):
            codes = queries[start : start + size]
            nodes = tree_ids[start : start + size]
            distances = np.zeros(size, np.uint8)
            for level in self._levels:
                child_counts = level.children[nodes]
                nodes = concat_ranges(level.first_child[nodes], child_counts)
                codes = np.repeat(codes, child_counts)
                distances = np.repeat(distances, child_counts)
                differing_bits = (codes ^ level.patterns[nodes]) & level.masks[nodes]
                distances += np.bitwise_count(differing_bits)
                in_radius = np.flatnonzero(distances <= radius)
                codes = codes[in_radius]
                nodes = nodes[in_radius]
                distances = distances[in_radius]
            yield codes, self._levels[-1].patterns[nodes]
