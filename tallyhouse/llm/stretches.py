"""Prefilter for exact substring search that discards spans which cannot occur in another text.

A window's signature is the minimum hash of the n-grams it contains (winnowing; Schleimer et al.,
2003). Identical windows have the same signature, and adjacent windows usually do too, so only about
one record per ten bytes is shuffled. If a signature occurs in no other text, neither does its
window. Hash collisions only cause false positives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.arrays import (
    batch_by_size,
    concat_ranges,
    iter_rows,
    find_runs,
    splitmix64,
    start_offsets,
)
from tallyhouse.llm.parcels import (
    PARCEL_SCHEMA,
    ShuffleRoute,
    count_shuffle_passes,
    split_into_passes,
    unpack_parcels,
)
from tallyhouse.llm.tables import ScratchTables
from tallyhouse.operators.joins import union_by_name

TEXT_BYTES_PER_GROUP = 4 << 20

_CHUNK_BYTES = 1 << 15
_SIGNATURE_BITS = 31
# Sentinel for a signature that the map task has already seen in multiple texts.
_SHARED = -1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPANS_SCHEMA = "text_no long, spans array<struct<start: long, end: long>>"


def find_candidate_spans(
    texts: DataFrame, total_bytes: int, window: int, scratch: ScratchTables
) -> DataFrame:
    """Return byte ``spans`` per ``text_no`` covering every window that also occurs in another text.

    ``texts`` must have ``text_no`` and ``bytes`` columns, and ``window`` must be at least 8 bytes.
    The result is materialised in ``scratch``.
    """
    route = ShuffleRoute.of(texts, total_bytes // TEXT_BYTES_PER_GROUP)

    def match_signatures(parcels: pa.Table) -> pa.Table:
        text_no, signatures, starts, counts = unpack_parcels(parcels)
        shared_idx = np.flatnonzero(
            _occurs_in_multiple_texts(signatures, text_no) | (signatures == _SHARED)
        )
        shared_runs = text_no[shared_idx], starts[shared_idx], counts[shared_idx]
        return pa.table(route.post(route.group_of(shared_runs[0]), *shared_runs))

    def merge_windows(parcels: pa.Table) -> pa.Table:
        text_no, starts, counts = unpack_parcels(parcels)
        return _merge_spans(text_no, starts, starts + counts + window - 1)

    emit = partial(_emit_signatures, window, route)
    signatures_df = scratch.store(
        texts.select("text_no", "bytes").mapInArrow(emit, PARCEL_SCHEMA)
    )
    # Signatures are nearly as large as the source text, and each shuffle hop writes another copy.
    passes = split_into_passes(
        signatures_df, "to", count_shuffle_passes(total_bytes * route.hops, total_bytes)
    )
    pass_matches = [
        scratch.store(
            pass_df.groupBy("to").applyInArrow(match_signatures, PARCEL_SCHEMA)
        )
        for pass_df in map(route.deliver, passes)
    ]
    scratch.drop(signatures_df)
    matches = route.deliver(union_by_name(pass_matches))
    candidates = scratch.store(
        matches.groupBy("to").applyInArrow(merge_windows, _SPANS_SCHEMA)
    )
    scratch.drop(*pass_matches)
    return candidates


def window_signatures(data: bytes, window: int) -> np.ndarray:
    """Compute the winnowing signature of each sliding window over ``data``."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    words ^= words >> 32
    ngram_size = max(window * 2 // 3 // 8, 1) * 8
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in range(0, ngram_size, 8):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    covered_bytes = ngram_size
    while step := min(covered_bytes - ngram_size + 1, window - covered_bytes):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered_bytes = covered_bytes + step
    return hashes


def _signature_runs(
    window: int, portions: list[tuple[int, int, bytes]]
) -> list[np.ndarray]:
    """Run-length encode window signatures as arrays of signature, text number, start and count."""
    text_no, offsets, contents = zip(*portions)
    sizes = np.array([*map(len, contents)])
    chunk_starts = start_offsets(sizes)
    chunk_ends = np.cumsum(sizes) - window + 1
    hashes = window_signatures(b"".join(contents), window)
    is_boundary = np.concatenate([[True], hashes[1:] != hashes[:-1], [True]])
    is_boundary[chunk_starts] = is_boundary[chunk_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    first_run = np.searchsorted(boundaries, chunk_starts)
    counts = np.searchsorted(boundaries, chunk_ends) - first_run
    run_idx = concat_ranges(first_run, counts)
    starts = boundaries[run_idx]
    text_offsets = starts + np.repeat(offsets - chunk_starts, counts)
    return [
        hashes[starts],
        np.repeat(text_no, counts),
        text_offsets,
        boundaries[run_idx + 1] - starts,
    ]


def _chunk_size(portion: tuple[int, int, bytes]) -> int:
    return len(portion[2])


def _emit_signatures(
    window: int, route: ShuffleRoute, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        (text_no, offset, data[offset : offset + _CHUNK_BYTES + window - 1])
        for text_no, data in iter_rows(batches)
        for offset in range(0, len(data) - window + 1, _CHUNK_BYTES)
    )
    for chunk_batch in batch_by_size(chunks, _chunk_size, 2 * TEXT_BYTES_PER_GROUP):
        runs = map(
            partial(_signature_runs, window),
            batch_by_size(sorted(chunk_batch), _chunk_size, _CHUNK_BYTES),
        )
        hashes, text_no, starts, counts = map(np.concatenate, zip(*runs))

        # To avoid skew, send a signature shared by several texts to its group once per batch.
        # Its runs are already known to match, so they are routed by text number instead.
        is_shared = _occurs_in_multiple_texts(hashes, text_no)
        shared_idx = np.flatnonzero(is_shared)
        needs_lookup = ~is_shared
        needs_lookup[
            shared_idx[np.unique(hashes[shared_idx], return_index=True)[1]]
        ] = True
        row_idx = np.concatenate([np.flatnonzero(needs_lookup), shared_idx])
        shuffle_keys = np.concatenate(
            [hashes[needs_lookup].view(np.int64), text_no[shared_idx]]
        )
        signatures = (splitmix64(shuffle_keys) & (1 << _SIGNATURE_BITS) - 1).view(
            np.int64
        )
        signatures[len(row_idx) - len(shared_idx) :] = _SHARED
        records = text_no[row_idx], signatures, starts[row_idx], counts[row_idx]
        yield route.post(route.group_of(shuffle_keys), *records)


def _occurs_in_multiple_texts(
    signatures: np.ndarray, text_no: np.ndarray
) -> np.ndarray:
    order = np.argsort(signatures)
    sorted_signatures = signatures[order]
    is_shared = np.zeros(len(order), bool)
    equals_next = sorted_signatures[1:] == sorted_signatures[:-1]
    duplicate_idx = order[np.append(equals_next, False) | np.append(False, equals_next)]
    (starts, sizes), texts = (
        find_runs(signatures[duplicate_idx]),
        text_no[duplicate_idx],
    )
    has_multiple_texts = np.minimum.reduceat(texts, starts) != np.maximum.reduceat(
        texts, starts
    )
    is_shared[duplicate_idx] = np.repeat(has_multiple_texts, sizes)
    return is_shared


def _merge_spans(text_no: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Table:
    order = np.lexsort([starts, text_no])
    text_no = text_no[order]
    starts = starts[order]
    ends = ends[order]
    is_boundary = (text_no[1:] != text_no[:-1]) | (starts[1:] > ends[:-1])
    is_start = np.append(True, is_boundary)
    is_end = np.append(is_boundary, True)
    spans = pa.StructArray.from_arrays(
        [starts[is_start], ends[is_end]], ["start", "end"]
    )
    list_offsets, _ = find_runs(text_no[is_start])
    span_lists = pa.ListArray.from_arrays(
        np.append(list_offsets, len(spans)).astype(np.int32), spans
    )
    return pa.table({"text_no": text_no[is_start][list_offsets], "spans": span_lists})
