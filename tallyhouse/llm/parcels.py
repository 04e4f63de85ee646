"""Shuffle billions of small integer records as compressed arrays instead of individual rows.

A parcel is one row holding a destination group (``to``) and a compressed batch of ``records``.
Columns are compressed by byte plane, so a record takes a few bytes where a row would take dozens.
Large shuffles run in multiple passes, each of which frees its disk space before the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import find_runs, splitmix64, start_offsets

PARCEL_SCHEMA = "to long, records binary"
FAN_OUT = 512
MIN_PASS_BYTES = 64 << 20

_PARCEL_ARROW_SCHEMA = pa.schema({"to": pa.int64(), "records": pa.binary()})


@dataclass(frozen=True)
class ShuffleRoute:
    """A multi-stage shuffle plan for approximately ``groups`` destination groups.

    With millions of groups, a map task would have only one record per group. Instead it emits at
    most ``FAN_OUT`` parcels, one per region (a set of groups). Each subsequent shuffle merges the
    parcels of many tasks and repartitions them into finer regions.
    """

    groups: int

    @classmethod
    def of(cls, table: DataFrame, min_groups: int) -> ShuffleRoute:
        """Create a route to at least ``min_groups``, or one per shuffle partition if that adds no hop."""
        num_partitions = int(
            table.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return cls(max(min_groups, min(num_partitions, FAN_OUT)))

    @property
    def hops(self) -> int:
        """The number of shuffles needed for a record to reach its group."""
        return (
            1
            if self.groups <= FAN_OUT
            else 1 + ShuffleRoute(-(-self.groups // FAN_OUT)).hops
        )

    def group_of(self, keys: np.ndarray) -> np.ndarray:
        """Hash-partition 64-bit keys evenly across the groups."""
        return ((splitmix64(keys) >> 32) * self.groups >> 32).view(np.int64)

    def post(
        self, to: np.ndarray, *columns: np.ndarray, regions: int = 1
    ) -> pa.RecordBatch:
        """Pack records into parcels. The first column is delta-encoded, so it should be ascending."""
        if (next_regions := regions * FAN_OUT) >= self.groups:
            return pack_parcels(to, *columns)
        return pack_parcels(ShuffleRoute(next_regions).group_of(to), *columns, to)

    def deliver(self, parcels: DataFrame, regions: int = 1) -> DataFrame:
        """Shuffle the parcels from ``post`` until each holds the records of a single group."""
        if (next_regions := regions * FAN_OUT) >= self.groups:
            return parcels

        def repack_parcels(region_parcels: pa.Table) -> pa.Table:
            *columns, to = unpack_parcels(region_parcels)
            return pa.table(self.post(to, *columns, regions=next_regions))

        salt = F.pmod(F.xxhash64("records"), self.groups // next_regions + 1)
        return self.deliver(
            parcels.groupBy("to", salt).applyInArrow(repack_parcels, PARCEL_SCHEMA),
            next_regions,
        )


def count_shuffle_passes(size: int, corpus_bytes: int, num_groups: int = 1) -> int:
    """Return the fewest passes needed to shuffle ``size`` bytes within the per-pass limit.

    The limit is half the corpus size, but at least ``MIN_PASS_BYTES``. The groups are divided among
    the passes, and every shuffle hop holds its own copy of the data.
    """
    max_pass_bytes = max(corpus_bytes / 2, MIN_PASS_BYTES)
    num_passes = 1
    while (
        size * ShuffleRoute(num_groups // num_passes).hops > num_passes * max_pass_bytes
    ):
        num_passes += 1
    return num_passes


def split_into_passes(table: DataFrame, key: str, num_passes: int) -> list[DataFrame]:
    """Split a table into one DataFrame per pass, keeping rows with the same key together."""
    return [
        table.filter(F.pmod(F.xxhash64(key), num_passes) == pass_id)
        for pass_id in range(num_passes)
    ]


def unpack_parcels(parcels: pa.Table) -> list[np.ndarray]:
    """Decode parcels into columns, in a record order that is deterministic across task retries."""
    columns, sizes = _decompress(sorted(parcels["records"].to_pylist()))
    prefix_sums = np.cumsum(columns[0])
    columns[0] = prefix_sums - np.repeat(
        (prefix_sums - columns[0])[start_offsets(sizes)], sizes
    )
    return columns


def pack_columns(*columns: np.ndarray) -> bytes:
    """Compress equal-length integer columns into one binary value."""
    return _compress(columns, [0], [len(columns[0])])[0]


def unpack_columns(records: bytes) -> list[np.ndarray]:
    """Decompress a value written by ``pack_columns`` into its columns."""
    return _decompress([records])[0]


def pack_parcels(
    to: np.ndarray, sorted_column: np.ndarray, *columns: np.ndarray
) -> pa.RecordBatch:
    """Build one parcel per distinct value of ``to``, preserving record order within each."""
    downcast_to = to.astype(np.min_scalar_type(to.max(initial=0)))
    order = np.argsort(downcast_to, kind="stable")
    to = downcast_to[order].astype(np.int64)
    sorted_column = sorted_column[order]
    starts, sizes = find_runs(to)
    deltas = np.diff(sorted_column, prepend=0)
    deltas[starts] = sorted_column[starts]
    records = _compress([deltas, *(column[order] for column in columns)], starts, sizes)
    return pa.record_batch([to[starts], records], _PARCEL_ARROW_SCHEMA)


def _compress(
    columns: Sequence[np.ndarray], starts: Sequence[int], sizes: Sequence[int]
) -> list[bytes]:
    """Compress slices of the columns, zigzag-encoding values and omitting all-zero high byte planes."""
    planes, widths = [], []
    for column in columns:
        column = column.astype("<i8", copy=False)
        zigzag = ((column << 1) ^ (column >> 63)).view("<u8")
        widths.append((int(zigzag.max(initial=1)).bit_length() + 7) // 8)
        planes += [zigzag.view(np.uint8)[byte::8] for byte in range(widths[-1])]
    matrix = np.stack(planes)
    header = bytes([len(widths), *widths])
    # Short matches within a byte plane are coincidental and cost more to encode than they save.
    zstd_params = zstandard.ZstdCompressionParameters.from_level(
        1, min_match=7, hash_log=8
    )
    compress = zstandard.ZstdCompressor(compression_params=zstd_params).compress
    slices = (
        matrix[:, start : start + size].copy() for start, size in zip(starts, sizes)
    )
    return [header + compress(chunk) for chunk in slices]


def _decompress(payloads: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Decompress slices and return the concatenated columns and each slice's record count."""
    num_columns = payloads[0][0]
    decompress = zstandard.ZstdDecompressor().decompress
    column_chunks = [[] for _ in range(num_columns)]
    sizes = []
    for payload in payloads:
        widths = payload[1 : 1 + num_columns]
        planes = np.frombuffer(decompress(payload[1 + num_columns :]), np.uint8)
        sizes.append(len(planes) // sum(widths))
        planes = planes.reshape(sum(widths), sizes[-1])
        for chunks, width in zip(column_chunks, widths):
            chunks.append(planes[:width])
            planes = planes[width:]
    return [
        _decode_byte_planes(chunks, sum(sizes)) for chunks in column_chunks
    ], np.array(sizes)


def _decode_byte_planes(chunks: Sequence[np.ndarray], size: int) -> np.ndarray:
    planes = np.zeros((max(map(len, chunks)), size), np.uint8)
    start = 0
    for chunk in chunks:
        planes[: len(chunk), start : start + chunk.shape[1]] = chunk
        start += chunk.shape[1]
    zigzag = planes[-1].astype(np.uint64)
    for plane in planes[-2::-1]:
        zigzag <<= 8
        zigzag |= plane
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64)
