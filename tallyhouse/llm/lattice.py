"""Segmentation lattices shared across pre-tokens with a common prefix.

Text is split into pre-tokens at boundaries that no piece can span, which are mostly between words.
The distinct pre-tokens of a batch are inserted into a trie. Each node represents a prefix and has
an edge for every piece that is a suffix of it, pointing to the ancestor where that piece starts.
Forward scores are therefore computed once per prefix, however many words and texts share it.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import unflatten_bytes, flatten_bytes, concat_ranges
from tallyhouse.llm.vocabulary import Vocabulary

# Longer spans without a natural boundary are split into multiple pre-tokens.
PRETOKEN_BYTES = 1024
PRETOKENS_PER_TRIE = 400_000
# Low enough that byte fallback is used only where no other piece matches.
FALLBACK_LOG_PROB = -10_000.0


def to_prefixed_bytes(text: Column | str) -> Column:
    """Cast text to binary, prepending a space to non-empty text as SentencePiece does."""
    prefixed = F.when(F.octet_length(text) > 0, F.concat(F.lit(" "), text))
    return F.coalesce(prefixed, text).cast("binary")


def pretoken_offsets(
    data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the pre-token boundary offsets in concatenated texts, including text boundaries."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = vocabulary.separable[
        data[:-1].astype(np.uint16) << 8 | data[1:]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    for i in np.flatnonzero(np.diff(boundaries) > PRETOKEN_BYTES):
        forced_splits = np.arange(
            boundaries[i] + PRETOKEN_BYTES, boundaries[i + 1], PRETOKEN_BYTES
        )
        for _ in range(3):
            forced_splits -= (data[forced_splits] & 0xC0) == 0x80
        is_boundary[forced_splits] = True
    return np.flatnonzero(is_boundary)


def build_lattices(
    data: np.ndarray, cuts: np.ndarray, vocabulary: Vocabulary
) -> Iterator[tuple[slice, Lattice]]:
    """Yield lattices of bounded size, each with the slice of pre-tokens it covers."""
    for start in range(0, len(cuts) - 1, PRETOKENS_PER_TRIE):
        pretokens = unflatten_bytes(data, cuts[start : start + PRETOKENS_PER_TRIE + 1])
        yield slice(start, start + len(pretokens)), Lattice(pretokens, vocabulary)


class Lattice:
    """A trie of pre-tokens, annotated with the pieces that end at each node.

    Node 0 is the root, and the rest are numbered in level order. ``terminals`` holds the end node
    of each input pre-token. The edges of node n run from ``first_edge[n]`` up to
    ``first_edge[n + 1]``. Each edge has a ``piece`` and the ``source`` node where the piece starts.
    """

    def __init__(self, pretokens: pa.Array, vocabulary: Vocabulary) -> None:
        encoded = pretokens.dictionary_encode()
        data, offsets = flatten_bytes(encoded.dictionary)
        byte_to_node, node_offsets, states = self._insert(data, offsets, vocabulary)
        self.terminals = byte_to_node[offsets[1:] - 1][encoded.indices.to_numpy()]

        self.edge_counts = vocabulary.ending_counts[states]
        self.first_edge = np.concatenate([[0], np.cumsum(self.edge_counts)])
        self.piece = vocabulary.endings[
            concat_ranges(vocabulary.ending_starts[states], self.edge_counts)
        ]
        depths = np.repeat(
            np.arange(len(self._levels)), np.diff(self._levels, prepend=0)
        )
        lengths = vocabulary.lengths[self.piece]
        self.source = byte_to_node[np.repeat(node_offsets, self.edge_counts) - lengths]
        self.source[np.repeat(depths, self.edge_counts) == lengths] = 0

    def forward(self, weights: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Score each node by summing piece weights along each path and combining across paths."""
        scores = np.zeros(self._levels[-1], weights.dtype)
        for start, end in pairwise(self._levels):
            edges = slice(self.first_edge[start], self.first_edge[end])
            path_scores = scores[self.source[edges]] + weights[self.piece[edges]]
            scores[start:end] = combine.reduceat(
                path_scores, self.first_edge[start:end] - edges.start
            )
        return scores

    def _insert(
        self, data: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build the trie by level. Return each byte's node, and each node's offset and state."""
        byte_to_node = np.zeros(len(data), np.int64)
        node_offsets, states, self._levels = (
            [np.zeros(1, np.int64)],
            [np.zeros(1, np.int64)],
            [1],
        )
        positions, ends = offsets[:-1], offsets[1:]
        parents = np.zeros(len(positions), np.int64)
        while len(positions):
            children, branches = pd.factorize(parents << 8 | data[positions])
            byte_to_node[positions] = children + self._levels[-1]
            self._levels.append(self._levels[-1] + len(branches))
            states.append(
                vocabulary.advance(states[-1][branches >> 8], branches & 0xFF)
            )
            node_offsets.append(np.empty(len(branches), np.int64))
            node_offsets[-1][children] = positions
            active = np.flatnonzero(positions + 1 < ends)
            positions = positions[active] + 1
            ends = ends[active]
            parents = children[active]
        return byte_to_node, np.concatenate(node_offsets), np.concatenate(states)
