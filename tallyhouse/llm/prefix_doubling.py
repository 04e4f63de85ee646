"""Rank the suffixes of a corpus by distributed prefix doubling (Manber and Myers, 1993).

A suffix's initial rank is its first few bytes. Each step pairs it with the rank at an increasing
offset, sorts the pairs, and assigns equal pairs the same new rank, which covers about twice as many
bytes. A suffix is discarded once it is unique (Dementiev et al., 2008), and iteration stops at the
window length. The new rank is the position of the pair's first occurrence, as only equality and the
earliest occurrence matter here; no step needs a global count.

Positions are stored in document order in slabs (chunks of bounded size). Each slab deduplicates its
pairs before the shuffle, so even a passage shared by a third of the corpus does not overload a
task. Pairs take many times the space of their text, so each step shuffles them in as many passes as
their count requires.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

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
    pack_parcels,
    pack_columns,
    unpack_parcels,
    unpack_columns,
)
from tallyhouse.llm.tables import ScratchTables, sum_column
from tallyhouse.operators.joins import union_by_name

SLAB_POSITIONS = MAX_WINDOW = 1 << 19

# Approximate shuffle size of a pair and its reply (the new rank) when the pair is raw text.
_PAIR_BYTES = 12
# Replies are grouped by blocks of adjacent positions; this many blocks balances the group sizes.
_BLOCKS_PER_GROUP = 16
# Position bit layout, high to low: partition id, slab index in the partition, offset in the slab.
_TASK_SHIFT, _SLAB_SHIFT = 40, 20
_NEIGHBOURS = 256
_UNIQUE_RANK = -1
_FIRST_RANK_BYTES = 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# ``pairs`` is an upper bound on the number of pairs the slab emits in the next step.
_SLAB_SCHEMA = "base long, layout binary, content binary, pairs long"
_SPAN_SCHEMA = "text_no long, start long, end long"


def prefix_lengths(window: int) -> list[int]:
    """Return the prefix length in bytes after each step, e.g. 7, 13, 25, 50 for a window of 50."""
    return (
        [window]
        if window <= _FIRST_RANK_BYTES
        else [*prefix_lengths(-(-window // 2)), window]
    )


def find_repeated_spans(
    segments: DataFrame, corpus_bytes: int, window: int, scratch: ScratchTables
) -> DataFrame:
    """Find spans of windows that also occur in a segment with a smaller ``doc``. Spans may overlap.

    ``segments`` has columns ``doc``, ``text_no``, ``start`` and ``bytes``. ``corpus_bytes`` is the
    size of the source corpus and limits how much is shuffled per pass. Windows never cross segment
    boundaries. The result has columns ``text_no``, ``start`` and ``end``.
    """
    stored_segments = scratch.store(segments.select("doc", "text_no", "start", "bytes"))
    sorted_segments = stored_segments.repartitionByRange("doc").sortWithinPartitions(
        "doc", "text_no", "start"
    )
    slab_tables = [
        scratch.store(
            sorted_segments.mapInArrow(partial(_build_slabs, window), _SLAB_SCHEMA)
        )
    ]
    scratch.drop(stored_segments)
    lengths = prefix_lengths(window)
    for (length, new_length), next_length in zip(
        pairwise(lengths), [*lengths[2:], window]
    ):
        slab_tables = _run_doubling_step(
            slab_tables,
            length,
            new_length - length,
            next_length - new_length,
            corpus_bytes,
            scratch,
        )
    return union_by_name(slab_tables).mapInArrow(
        partial(_find_duplicate_windows, window), _SPAN_SCHEMA
    )


def _run_doubling_step(
    slab_tables: list[DataFrame],
    length: int,
    offset: int,
    next_offset: int,
    corpus_bytes: int,
    scratch: ScratchTables,
) -> list[DataFrame]:
    """Extend ranks from ``length`` to ``length + offset`` bytes: shuffle, sort, and shuffle back.

    The returned tables replace ``slab_tables``, which are dropped. Ranks are stored and shuffled as
    distances from their position, which are constant along a duplicated passage and compress well.
    """
    slabs = union_by_name(slab_tables)
    rank_is_position = length > _FIRST_RANK_BYTES
    num_pairs = sum_column(slabs, "pairs")
    num_groups = num_pairs // SLAB_POSITIONS
    num_passes = count_shuffle_passes(num_pairs * _PAIR_BYTES, corpus_bytes, num_groups)
    route = ShuffleRoute.of(slabs, num_groups // num_passes)
    # Limit skew: even a passage in every slab should add at most one slab's worth of pairs to a group.
    region_size = min(_NEIGHBOURS, SLAB_POSITIONS // (slabs.count() + 1) + 1)
    block_size = SLAB_POSITIONS * num_passes // _BLOCKS_PER_GROUP

    def get_regions(left: np.ndarray) -> np.ndarray:
        return left // region_size if rank_is_position else left

    def iter_pair_indices(
        ranks: np.ndarray, pass_ids: Iterable[int]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        needs_rerank = _may_repeat(ranks, offset)
        if rank_is_position:
            needs_rerank &= ~_keeps_rank(ranks, offset)
        assigned_passes = _assign_passes(
            get_regions(ranks[: len(needs_rerank)]), num_passes
        )
        for pass_id in pass_ids:
            indices = np.flatnonzero(needs_rerank & (assigned_passes == pass_id))
            yield indices, indices[
                _find_representatives(ranks[indices], ranks[indices + offset])
            ]

    def iter_records(
        pass_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        for base, layout, content, _ in iter_rows(batches):
            ranks = _decode_ranks(base, layout, content, length)
            ((indices, representatives),) = iter_pair_indices(ranks, [pass_id])
            indices = indices[representatives == indices]
            left = ranks[indices]
            right = ranks[indices + offset]
            origin = (base + indices) * rank_is_position
            # Shuffle only the part of the right rank that cannot be derived from the left rank.
            residuals = (
                right - left - offset
                if rank_is_position
                else right >> 8 * (length - offset)
            )
            group_ids = route.group_of(
                splitmix64(get_regions(left)) + residuals.view(np.uint64)
            )
            yield group_ids, base + indices, left - origin, residuals

    def pack_pairs(
        pass_id: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_size(
            iter_records(pass_id, batches),
            lambda columns: len(columns[0]),
            SLAB_POSITIONS,
        ):
            yield route.post(*map(np.concatenate, zip(*batch)))

    def rerank(parcels: pa.Table) -> pa.Table:
        positions, left, residuals = unpack_parcels(parcels)
        first_positions, is_repeated = _find_first_occurrences(
            left + positions * rank_is_position, residuals, positions
        )
        positions, distances = (
            positions[is_repeated],
            (positions - first_positions)[is_repeated],
        )
        return pa.table(
            route.post(route.group_of(positions // block_size), positions, distances)
        )

    def update_ranks(slab: pa.Table, replies: pa.Table) -> pa.Table:
        ((base, layout, content, _),) = iter_rows(slab.to_batches())
        ranks = _decode_ranks(base, layout, content, length)
        distances = np.full(len(ranks), _UNIQUE_RANK)
        if rank_is_position:
            unchanged = np.flatnonzero(
                _may_repeat(ranks, offset) & _keeps_rank(ranks, offset)
            )
            distances[unchanged] = base + unchanged - ranks[unchanged]
        if len(replies):
            reply_positions, reply_distances = unpack_parcels(replies)
            distances[reply_positions - base] = reply_distances
        for indices, representatives in iter_pair_indices(ranks, range(num_passes)):
            duplicates = indices[representatives != indices]
            originals = representatives[representatives != indices]
            distances[originals] = distances[originals].clip(min=0)
            distances[duplicates] = distances[originals] + (duplicates - originals)
        ranks = _distances_to_positions(base, distances)
        needs_rerank = _may_repeat(ranks, next_offset) & ~_keeps_rank(
            ranks, next_offset
        )
        return pa.table(
            _make_slab_batch(
                base, layout, pack_columns(distances), np.count_nonzero(needs_rerank)
            )
        )

    reply_tables = []
    for pass_id in range(num_passes):
        pair_parcels = route.deliver(
            slabs.mapInArrow(partial(pack_pairs, pass_id), PARCEL_SCHEMA)
        )
        reply_parcels = route.deliver(
            pair_parcels.groupBy("to").applyInArrow(rerank, PARCEL_SCHEMA)
        )
        reply_tables.append(
            scratch.store(
                reply_parcels.groupBy("to").applyInArrow(
                    _pack_replies_by_slab, PARCEL_SCHEMA
                )
            )
        )

    all_replies = union_by_name(reply_tables)
    shuffle_bytes = sum_column(slabs, F.length("content")) + sum_column(
        all_replies, F.length("records")
    )
    num_update_passes = count_shuffle_passes(shuffle_bytes, corpus_bytes)
    reranked_tables = []
    for pass_slabs, pass_replies in zip(
        split_into_passes(slabs, "base", num_update_passes),
        split_into_passes(all_replies, "to", num_update_passes),
    ):
        cogrouped = pass_slabs.groupBy("base").cogroup(pass_replies.groupBy("to"))
        reranked_tables.append(
            scratch.store(cogrouped.applyInArrow(update_ranks, _SLAB_SCHEMA))
        )
    scratch.drop(*slab_tables, *reply_tables)
    return reranked_tables


def _build_slabs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split segments into chunks and pack them into slabs.

    ``layout`` holds each chunk's text number, start offset, size and document start position.
    """
    chunks = (
        (
            doc,
            text_no,
            start + offset,
            data[offset : offset + SLAB_POSITIONS + window - 1],
        )
        for doc, text_no, start, data in iter_rows(batches)
        for offset in range(0, len(data) - window + 1, SLAB_POSITIONS)
    )
    base = TaskContext.get().partitionId() << _TASK_SHIFT
    current_doc = None
    doc_start = 0
    for slab_chunks in batch_by_size(
        chunks, lambda chunk: len(chunk[3]), SLAB_POSITIONS
    ):
        layout, position = [], base
        for doc, text_no, start, data in slab_chunks:
            if doc != current_doc:
                current_doc, doc_start = doc, position
            layout.append((text_no, start, len(data), doc_start))
            position += len(data)
        content = b"".join(chunk[3] for chunk in slab_chunks)
        yield _make_slab_batch(
            base, pack_columns(*np.array(layout).T), content, len(content)
        )
        base += 1 << _SLAB_SHIFT


def _make_slab_batch(
    base: int, layout: bytes, content: bytes, pairs: int
) -> pa.RecordBatch:
    columns = {
        "base": [base],
        "layout": [layout],
        "content": [content],
        "pairs": [pairs],
    }
    return pa.record_batch(columns)


def _decode_ranks(base: int, layout: bytes, content: bytes, length: int) -> np.ndarray:
    """Decode a slab's ranks: initially raw bytes as integers, later positions stored as distances."""
    if length > _FIRST_RANK_BYTES:
        return _distances_to_positions(base, *unpack_columns(content))
    ranks = (
        np.ndarray(len(content), "<i8", content + bytes(7), strides=1)
        & (1 << 8 * length) - 1
    )
    ends = np.cumsum(unpack_columns(layout)[2])
    ranks[concat_ranges(ends - length + 1, np.full(len(ends), length - 1))] = (
        _UNIQUE_RANK
    )
    return ranks


def _distances_to_positions(base: int, distances: np.ndarray) -> np.ndarray:
    positions = np.arange(base, base + len(distances))
    positions -= distances
    positions[distances == _UNIQUE_RANK] = _UNIQUE_RANK
    return positions


def _may_repeat(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Flag positions whose extended prefix may repeat: no rank up to ``offset`` ahead is unique."""
    may_repeat, covered = ranks != _UNIQUE_RANK, 0
    while step := min(covered + 1, offset - covered):
        may_repeat = may_repeat[:-step] & may_repeat[step:]
        covered = covered + step
    return may_repeat


def _keeps_rank(ranks: np.ndarray, offset: int) -> np.ndarray:
    """Flag positions whose rank is unchanged because the prefix's first occurrence extends identically.

    This holds for all positions with the extended prefix or for none, so these pairs skip the
    shuffle. Checking the middle rank excludes matches where one half ends a segment and the other
    starts the next.
    """
    left = ranks[: len(ranks) - offset]
    middle = offset // 2
    return (ranks[offset:] - left == offset) & (
        ranks[middle:][: len(left)] - left == middle
    )


def _assign_passes(regions: np.ndarray, num_passes: int) -> np.ndarray:
    hashes = regions.view(np.uint64) * _HASH_MULTIPLIER
    hashes >>= 32
    hashes *= num_passes
    hashes >>= 32
    return hashes


def _find_representatives(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the index of each pair's first occurrence, or its own index on a hash collision."""
    indices = np.arange(len(left), dtype=np.int32)
    bits = len(left).bit_length() + 1
    slots = (splitmix64(left * 31 + right) >> 64 - bits).view(np.int64)
    hash_table = np.empty(1 << bits, np.int32)
    hash_table[slots[::-1]] = indices[::-1]
    first = hash_table[slots]
    candidates = np.flatnonzero(first != indices)
    collisions = candidates[
        (left[first[candidates]] != left[candidates])
        | (right[first[candidates]] != right[candidates])
    ]
    first[collisions] = collisions
    return first


def _find_first_occurrences(
    left: np.ndarray, right: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rank pair's first position and whether the pair occurs more than once.

    Sorts by hash, which is much faster, and falls back to sorting by both ranks on a collision.
    """
    hashes = splitmix64(left) + right.view(np.uint64)
    order = np.argsort(hashes)
    starts, sizes = find_runs(left[order], right[order])
    if not np.diff(hashes[order[starts]]).all():
        order = np.lexsort([right, left])
        starts, sizes = find_runs(left[order], right[order])
    first_positions = np.empty_like(positions)
    is_repeated = np.empty(len(order), bool)
    first_positions[order] = np.repeat(
        np.minimum.reduceat(positions[order], starts), sizes
    )
    is_repeated[order] = np.repeat(sizes > 1, sizes)
    return first_positions, is_repeated


def _pack_replies_by_slab(replies: pa.Table) -> pa.Table:
    """Repack replies into one parcel per slab, sorted by position for much better compression."""
    positions, distances = unpack_parcels(replies)
    order = np.argsort(positions)
    positions = positions[order]
    distances = distances[order]
    return pa.table(
        pack_parcels(positions >> _SLAB_SHIFT << _SLAB_SHIFT, positions, distances)
    )


def _find_duplicate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield spans of consecutive windows whose first occurrence is in an earlier document."""
    for base, layout, content, _ in iter_rows(batches):
        text_no, starts, sizes, doc_starts = unpack_columns(layout)
        ranks = _decode_ranks(base, layout, content, window)
        is_duplicate = (ranks != _UNIQUE_RANK) & (ranks < np.repeat(doc_starts, sizes))
        run_starts, run_lengths = find_runs(is_duplicate)
        run_starts, run_lengths = (
            run_starts[is_duplicate[run_starts]],
            run_lengths[is_duplicate[run_starts]],
        )
        chunk_indices = np.searchsorted(np.cumsum(sizes), run_starts, side="right")
        span_starts = run_starts + (starts - start_offsets(sizes))[chunk_indices]
        columns = [
            text_no[chunk_indices],
            span_starts,
            span_starts + run_lengths + window - 1,
        ]
        yield pa.record_batch(columns, ["text_no", "start", "end"])
