"""Count the tokens in each text's most likely segmentation without materialising them.

A forward pass over the shared trie computes, at each terminal node, the pre-token's best score and
the number of pieces on that path. A text's token count is the sum over its pre-tokens.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import flatten_bytes, map_slices
from tallyhouse.llm.lattice import (
    FALLBACK_LOG_PROB,
    build_lattices,
    pretoken_offsets,
    to_prefixed_bytes,
)
from tallyhouse.llm.tables import with_struct_fields
from tallyhouse.llm.vocabulary import Vocabulary

# Path costs are bit-packed: the score (in millionths) in the high bits, the piece count in the low.
_SCORE_UNITS = 1_000_000
_COUNT_BITS = 16
_COUNTS_TYPE = pa.struct({"n_pretokens": pa.int64(), "n_tokens": pa.int64()})


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, text: str = "text"
) -> DataFrame:
    """Add ``n_pretokens`` and ``n_tokens`` for each document's full text, without a shuffle.

    Ties go to the segmentation with fewer tokens. Out-of-vocabulary characters count as one token
    per byte. Both counts are 0 for null or empty text, and BOS/EOS tokens are not included.
    """
    counts = map_slices(
        partial(_count_batch_tokens, vocabulary), to_prefixed_bytes(text), _COUNTS_TYPE
    )
    return with_struct_fields(documents, counts)


def _count_batch_tokens(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    log_probs = np.where(
        vocabulary.is_fallback, FALLBACK_LOG_PROB, vocabulary.log_probs
    )
    costs = (np.rint(-log_probs * _SCORE_UNITS).astype(np.int64) << _COUNT_BITS) + 1

    data, offsets = flatten_bytes(texts)
    pretoken_bounds = pretoken_offsets(data, offsets, vocabulary)
    counts = np.zeros(len(pretoken_bounds), np.int64)
    for pretokens, lattice in build_lattices(data, pretoken_bounds, vocabulary):
        piece_counts = lattice.forward(costs, np.minimum) & ((1 << _COUNT_BITS) - 1)
        counts[1:][pretokens] = piece_counts[lattice.terminals]

    text_bounds = np.searchsorted(pretoken_bounds, offsets)
    totals = [np.diff(text_bounds), np.diff(np.cumsum(counts)[text_bounds])]
    return pa.StructArray.from_arrays(totals, fields=list(_COUNTS_TYPE))
