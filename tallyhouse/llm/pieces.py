"""SentencePiece encoding with subword regularization sampling (Kudo, 2018), and decoding.

Forward filtering sums the probability of all segmentations of each prefix. Backward sampling then
walks from the end of each pre-token to its start, sampling one piece at a time. Every random draw
is a hash of the seed, the row's key and the position in the text, so results are deterministic
across batches, executors and task retries.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import unflatten_bytes, flatten_bytes, map_slices, splitmix64
from tallyhouse.llm.lattice import (
    FALLBACK_LOG_PROB,
    Lattice,
    build_lattices,
    pretoken_offsets,
    to_prefixed_bytes,
)
from tallyhouse.llm.tables import with_struct_fields
from tallyhouse.llm.vocabulary import Vocabulary

_SAMPLE_BITS = 24
_ENCODING_TYPE = pa.struct(
    {"piece_ids": pa.list_(pa.int32()), "n_pieces": pa.int64(), "lossless": pa.bool_()}
)


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    key: str = "doc_id",
    text: str = "text",
    alpha: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Encode each full text without a shuffle, adding ``piece_ids``, ``n_pieces`` and ``lossless``.

    A segmentation is sampled in proportion to its probability raised to ``alpha``: 0 samples
    uniformly, and a large value picks the most likely one. Use a different ``seed`` for each epoch.
    Rows with the same key and text get the same pieces; the key may be of any type, or null.
    ``lossless`` is true if decoding the pieces reproduces the text byte for byte. Null text gives
    null ids and empty text gives an empty array; both are lossless with 0 pieces.
    """
    if not 0 <= alpha <= 100:
        raise ValueError("alpha must be between 0 and 100")
    rows = F.struct(
        to_prefixed_bytes(text).alias("text"),
        F.xxhash64(F.lit(seed), key).alias("seed"),
    )
    return with_struct_fields(
        documents, map_slices(partial(_encode, vocabulary, alpha), rows, _ENCODING_TYPE)
    )


def decode(
    encoded: DataFrame,
    vocabulary: Vocabulary,
    piece_ids: str = "piece_ids",
    text: str = "text",
) -> DataFrame:
    """Decode each row's piece ids into the column named by ``text``.

    A null array decodes to null. Control pieces and null ids produce no text; an out-of-vocabulary
    id raises an error.
    """
    ids = F.col(piece_ids).cast("array<int>")
    decoded_bytes = map_slices(partial(_decode, vocabulary), ids, pa.binary())
    return encoded.withColumn(text, decoded_bytes.cast("string"))


def _encode(vocabulary: Vocabulary, alpha: float, rows: pa.StructArray) -> pa.Array:
    texts, seeds = rows.flatten()
    data, offsets = flatten_bytes(texts)
    boundaries = pretoken_offsets(data, offsets, vocabulary)
    pretoken_seeds = np.repeat(
        seeds.to_numpy() - offsets[:-1], np.diff(np.searchsorted(boundaries, offsets))
    )
    weights = np.where(
        vocabulary.is_fallback, FALLBACK_LOG_PROB, alpha * vocabulary.log_probs
    )

    piece_by_offset = np.full(len(data), -1, np.int32)
    for pretokens, lattice in build_lattices(data, boundaries, vocabulary):
        thresholds = _sampling_thresholds(lattice, weights)
        nodes = lattice.terminals
        positions = boundaries[1:][pretokens]
        base_seeds = pretoken_seeds[pretokens]
        while len(nodes):
            edges = _sample_edges(
                lattice.first_edge[nodes], thresholds, base_seeds + positions
            )
            pieces = lattice.piece[edges]
            nodes = lattice.source[edges]
            positions = positions - vocabulary.lengths[pieces]
            piece_by_offset[positions] = pieces
            active = np.flatnonzero(nodes)
            nodes = nodes[active]
            positions = positions[active]
            base_seeds = base_seeds[active]

    starts = np.flatnonzero(piece_by_offset >= 0)
    list_offsets = np.searchsorted(starts, offsets)
    ids = pa.ListArray.from_arrays(
        list_offsets.astype(np.int32), piece_by_offset[starts], mask=texts.is_null()
    )
    lossless = pc.equal(_ids_to_bytes(vocabulary, ids), unflatten_bytes(data, offsets))
    return pa.StructArray.from_arrays(
        [ids, np.diff(list_offsets), lossless], fields=list(_ENCODING_TYPE)
    )


def _sampling_thresholds(lattice: Lattice, weights: np.ndarray) -> np.ndarray:
    """Return each edge's cumulative probability among the incoming edges of its node.

    Probabilities are fixed-point integers, so their sums do not depend on the rest of the lattice.
    """
    scores = lattice.forward(weights, np.logaddexp)
    path_scores = scores[lattice.source] + weights[lattice.piece]
    edge_probs = np.exp(path_scores - np.repeat(scores, lattice.edge_counts))
    prefix_sums = np.concatenate(
        [[0], np.cumsum(np.ceil(edge_probs * (1 << _SAMPLE_BITS)), dtype=np.int64)]
    )
    node_base_sums = np.repeat(
        prefix_sums[lattice.first_edge[:-1]], lattice.edge_counts
    )
    return (prefix_sums[1:] - node_base_sums).astype(np.int32)


def _sample_edges(
    first_edges: np.ndarray, thresholds: np.ndarray, seeds: np.ndarray
) -> np.ndarray:
    """Select, for each node, the first edge whose threshold exceeds the node's random draw."""
    edges = first_edges.copy()
    draws = (splitmix64(seeds) >> (64 - _SAMPLE_BITS)).astype(np.int32)
    active = np.flatnonzero(draws >= thresholds[edges])
    while len(active):
        edges[active] += 1
        active = active[draws[active] >= thresholds[edges[active]]]
    return edges


def _ids_to_bytes(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    data, offsets = flatten_bytes(vocabulary.surfaces.take(ids.flatten()))
    counts = ids.value_lengths().fill_null(0).to_numpy()
    return unflatten_bytes(data, offsets[np.concatenate([[0], np.cumsum(counts)])])


def _decode(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    prefixed = _ids_to_bytes(vocabulary, ids).cast(pa.binary())
    trimmed = pc.binary_replace_slice(prefixed, 0, 1, "")
    texts = pc.if_else(pc.starts_with(prefixed, " "), trimmed, prefixed)
    return pc.if_else(ids.is_valid(), texts, None)
