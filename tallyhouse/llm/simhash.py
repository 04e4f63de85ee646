"""Near-duplicate detection with SimHash (Charikar, 2002) and a Gray-order index.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Spark sorts them by
Gray rank and splits them into blocks, which form the top level of the index. A pair of blocks is
pruned unless the bits common to each block's members allow a match within the Hamming radius.
Tasks then search the lower levels of the index for the remaining pairs.

To avoid comparing all pairs of blocks, fingerprints are sorted per shard. Fingerprints within the
radius match exactly on some of their bit slices (Manku et al., 2007), so they share a shard. The
search is exact, and a skewed shard is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.arrays import bounded_slices, map_slices, concat_ranges, find_runs
from tallyhouse.llm.gray_index import GrayIndex, shared_bits, with_gray_rank
from tallyhouse.llm.groups import LINK_SCHEMA, spanning_links, with_component_id
from tallyhouse.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    ScratchTables,
    join_results,
    document_join_keys,
    document_key,
    store,
    unique_column_name,
)

HASH_SEED = 42
BLOCK_SIZE = 1024

_MAX_SHARD_SLICES = 4
_CHUNK_BYTES = 1 << 18
_SPACE = re.compile(rb"\s|\Z")
_BLOCK_SCHEMA = "shard long, first long, mask long, pattern long, codes array<long>"


def fingerprint(text: str, shingle_words: int = 4) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half the shingles. Text shorter than ``shingle_words`` words forms a
    single shingle. Null or blank text has fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words)
    return map_slices(compute, F.col(text).cast("binary"), pa.int64())


def near_duplicate_groups(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and ``component_id``, dropping other columns.

    ``component_id`` is the smallest id in the row's connected component. Fingerprints are linked if
    their Hamming distance is at most ``max_distance``, so all null and empty texts form one group.
    Rows with null ids are linked as usual; ``component_id`` is null only if all ids in the group are.
    """
    members = _assign_components(documents, key, text, shingle_words, max_distance)
    return members.select("id", "node", "component_id").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = 4,
    max_distance: int = 4,
) -> DataFrame:
    """Keep a single copy of the row with the smallest id in each near-duplicate group."""
    members = _assign_components(documents, key, text, shingle_words, max_distance)
    canonical = members.groupBy("root").agg(
        F.min(F.struct(*DOCUMENT_KEY_COLUMNS)).alias("first")
    )
    group_col = unique_column_name(documents, "_group")
    row_num_col = unique_column_name(documents, "_copy")
    join_keys = document_join_keys(key, text)
    joined = join_results(
        documents,
        canonical.select("root", "first.*"),
        join_keys,
        lambda result: {group_col: result.root},
    )
    row_num = F.row_number().over(Window.partitionBy(group_col).orderBy(key))
    ranked = joined.filter(F.col(group_col).isNotNull()).withColumn(
        row_num_col, row_num
    )
    return ranked.filter(F.col(row_num_col) == 1).drop(group_col, row_num_col)


def hamming_links(codes: DataFrame, radius: int, scratch: ScratchTables) -> DataFrame:
    """Return edges connecting distinct ``node`` codes within the radius, as a forest per task."""
    masks = F.array(
        *[F.lit(mask).cast("long") for mask in shard_masks(radius, codes.count())]
    )
    sharded = with_gray_rank(codes, "node").withColumn("mask", F.explode(masks))
    shard = F.xxhash64("mask", F.col("node").bitwiseAND(F.col("mask")))
    blocks = scratch.store(
        sharded.select(shard.alias("shard"), "gray_rank", "node")
        .repartitionByRange("shard", "gray_rank")
        .sortWithinPartitions("shard", "gray_rank")
        .mapInArrow(_split_into_blocks, _BLOCK_SCHEMA)
    )
    join_condition = F.expr(
        "one.shard = other.shard AND one.first <= other.first"
        f" AND bit_count((one.pattern ^ other.pattern) & one.mask & other.mask) <= {radius:d}"
    )
    return (
        blocks.alias("one")
        .join(blocks.alias("other"), join_condition)
        .repartition("one.shard", "one.first", "other.first")
        .select(F.col("one.codes").alias("queries"), "other.codes")
        .mapInArrow(partial(_search_blocks, radius), LINK_SCHEMA)
    )


def shard_masks(radius: int, count: int) -> list[int]:
    """Return signed bit masks such that any two codes within the radius match under at least one.

    With ``radius + n`` slices, at least n match exactly. More slices give more, smaller shards; n is
    the smallest value for which ``count`` random codes yield shards no larger than one block.
    """
    if not 0 <= radius < 32:
        raise ValueError("The distance must be between 0 and 31 bits")
    n_matching = 1
    while n_matching < _MAX_SHARD_SLICES and count > BLOCK_SIZE << (
        64 * n_matching // (radius + n_matching)
    ):
        n_matching += 1
    slices = [
        bits.sum() for bits in np.array_split(1 << np.arange(64), radius + n_matching)
    ]
    return [int(sum(subset)) for subset in combinations(slices, n_matching)]


def _assign_components(
    documents: DataFrame, key: str, text: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``id``, document key, ``node`` (fingerprint), ``root`` and ``component_id`` per row."""
    code = fingerprint(text, shingle_words).alias("node")
    fingerprinted = store(
        documents.select(F.col(key).alias("id"), *document_key(key, text), code)
    )
    with ScratchTables(documents.sparkSession) as scratch:
        codes = scratch.store(
            fingerprinted.groupBy("node").agg(F.min("id").alias("first_id"))
        )
        links = scratch.store(hamming_links(codes, max_distance, scratch))
        return fingerprinted.join(store(with_component_id(codes, links)), "node")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    codes = bytearray()
    for text in texts.fill_null(b"").to_pylist():
        bit_counts, n_shingles = np.zeros(64, np.int64), 0
        for shingles in _iter_shingles(text, shingle_words):
            hashes = np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
            )
            bit_counts += (
                np.unpackbits(hashes.view(np.uint8))
                .reshape(-1, 64)
                .sum(0, dtype=np.int32)
            )
            n_shingles += len(hashes)
        codes += np.packbits(2 * bit_counts > n_shingles).tobytes()
    return pa.array(np.frombuffer(codes, np.int64))


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in chunks to avoid holding all the words of a long text in memory."""
    words, start, n_words = [], 0, 0
    while start < len(text):
        end = _SPACE.search(text, min(start + _CHUNK_BYTES, len(text))).end()
        chunk_words = text[start:end].lower().split()
        words = words[max(len(words) - size + 1, 0) :] + chunk_words
        start, n_words = end, n_words + len(chunk_words)
        yield map(b" ".join, zip(*(words[shift:] for shift in range(size))))
    if 0 < n_words < size:
        yield iter([b" ".join(words)])


def _split_into_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        shards, ranks, codes = (column.to_numpy() for column in batch.columns)
        _, sizes = find_runs(shards)
        starts = np.flatnonzero(
            concat_ranges(np.zeros_like(sizes), sizes) % BLOCK_SIZE == 0
        )
        masks, patterns = shared_bits(np.full(len(codes), -1), codes, starts)
        block_codes = pa.ListArray.from_arrays(
            np.append(starts, len(codes)).astype(np.int32), codes
        )
        columns = [shards[starts], ranks[starts], masks, patterns, block_codes]
        yield pa.record_batch(columns, ["shard", "first", "mask", "pattern", "codes"])


def _search_blocks(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for queries, blocks in (
        chunk.columns for batch in batches for chunk in bounded_slices(batch)
    ):
        codes, query_codes = (
            lists.flatten().to_numpy().view(np.uint64) for lists in (blocks, queries)
        )
        index = GrayIndex(codes, blocks.value_lengths().to_numpy())
        tree_ids = np.repeat(
            np.arange(len(queries)), queries.value_lengths().to_numpy()
        )
        for src, dst in index.search(query_codes, tree_ids, radius):
            is_distinct = src != dst
            links = spanning_links(
                src[is_distinct].view(np.int64), dst[is_distinct].view(np.int64)
            )
            yield pa.record_batch(list(links), ["node", "root"])
