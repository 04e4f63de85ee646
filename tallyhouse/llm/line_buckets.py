"""Bucketing and skew handling for the edit-distance join over lines.

Lines generated from one template share its segments, so they would all be compared pairwise.
However, any split into ``max_edits + 1`` segments finds every similar pair. Skewed buckets are
therefore split again, at cut points that leave some variable content in each segment, for as long
as that helps. Cut points are chosen from a sample, which affects performance but never the result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.tables import DOCUMENT_KEY_COLUMNS, ScratchTables
from tallyhouse.operators.joins import join_aggregates, union_by_name

LINE_KEY_COLUMNS = [*DOCUMENT_KEY_COLUMNS, "number"]
BLOCK_LINES = 512
BLOCK_CHARS = 8 << 20

_CUT_POSITIONS = 256
_LAYOUT_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "backwards": pa.bool_(), "cuts": pa.list_(pa.int32())}
)


def filter_shared_buckets(entries: DataFrame) -> DataFrame:
    """Keep entries whose ``bucket`` has a segment and another entry; add its ``blocks`` count."""
    num_blocks = F.ceil(
        F.greatest(F.count("*") / BLOCK_LINES, F.sum("length") / BLOCK_CHARS)
    )
    is_shared = (F.count("*") > 1) & F.max("is_segment")
    buckets = (
        entries.groupBy("bucket")
        .agg(F.when(is_shared, num_blocks).alias("blocks"))
        .dropna()
    )
    return join_aggregates(entries, buckets, "bucket", how="inner").drop("length")


def split_skewed_buckets(
    entries: DataFrame, max_edits: int, scratch: ScratchTables
) -> DataFrame:
    """Repeatedly split skewed buckets on ``line`` segments and assign each entry to a ``block``."""

    def choose_layout(sample: pa.Table) -> pa.Table:
        return _choose_layout(sample, max_edits + 1)

    finished_dfs = []
    entries = entries.withColumn("parent_blocks", F.col("blocks") * 2)
    while True:
        entries = scratch.store(
            entries.withColumn("block", F.pmod(F.xxhash64(*LINE_KEY_COLUMNS), "blocks"))
        )
        # Only buckets that shrank by at least half are split again, which guarantees termination.
        should_split = F.col("blocks").between(
            2 * (max_edits + 1), F.col("parent_blocks") / 2
        )
        samples = entries.where(should_split & (F.col("block") == 0)).groupBy("bucket")
        layouts = scratch.store(
            samples.applyInArrow(choose_layout, from_arrow_schema(_LAYOUT_SCHEMA))
        )
        if layouts.isEmpty():
            return union_by_name([*finished_dfs, entries])
        finished_dfs.append(entries.join(layouts, "bucket", "anti"))
        size_cols = F.length("line").alias("length"), F.col("blocks").alias(
            "parent_blocks"
        )
        sub_buckets = F.inline(_sub_bucket_keys(max_edits))
        entries = entries.join(layouts, "bucket").select(
            *LINE_KEY_COLUMNS, "line", *size_cols, sub_buckets
        )
        entries = filter_shared_buckets(entries)


def _sub_bucket_keys(max_edits: int) -> Column:
    """Build keys for a line's segments between ``cuts``, plus probe keys to match other lines."""
    line, cuts = F.col("line"), F.col("cuts")
    text = F.when(F.col("backwards"), F.reverse(line)).otherwise(line)

    def build_entry(segment: int, shift: int) -> Column:
        substring = F.substring(
            text, cuts[segment] + shift + 1, cuts[segment + 1] - cuts[segment]
        )
        key = F.xxhash64("bucket", F.lit(segment), substring)
        return F.struct(key.alias("bucket"), F.lit(shift == 0).alias("is_segment"))

    return F.array(
        *[
            build_entry(n, shift)
            for n in range(max_edits + 1)
            for shift in range(-n, n + 1)
        ]
    )


def _choose_layout(sample: pa.Table, num_segments: int) -> pa.Table:
    """Return the cut points that best distribute a bucket, or no rows if none halve the work."""
    bucket = sample["bucket"][0].as_py()
    num_blocks = sample["blocks"][0].as_py()
    lines = sample["line"].to_pylist()
    lines_by_direction = {False: lines, True: [line[::-1] for line in lines]}
    layouts = []
    max_collision_rate = 1 / (2 * num_segments)
    for is_reversed, texts in lines_by_direction.items():
        while max_collision_rate * num_blocks >= 1 / 8 and (
            cuts := _find_cut_points(texts, num_segments, max_collision_rate)
        ):
            layouts = [{"bucket": bucket, "backwards": is_reversed, "cuts": cuts}]
            max_collision_rate /= 2
    return pa.Table.from_pylist(layouts, _LAYOUT_SCHEMA)


def _find_cut_points(
    lines: list[str], num_segments: int, share: float
) -> list[int] | None:
    """Greedily end each segment once its pairwise collision rate is at most ``share``."""
    max_length = max(map(len, lines))
    step = max_length // _CUT_POSITIONS + 1
    max_collisions = share * len(lines) * (len(lines) - 1)
    cuts, group_ids = [0], 0
    for start in range(0, max_length, step):
        chunk_ids, _ = pd.factorize(
            np.array([line[start : start + step] for line in lines], object)
        )
        group_ids, _ = pd.factorize(group_ids * len(lines) + chunk_ids)
        group_sizes = np.bincount(group_ids)
        if group_sizes @ (group_sizes - 1) <= max_collisions:
            cuts, group_ids = [*cuts, start + step], 0
            if len(cuts) > num_segments:
                return cuts
    return None
