"""Merge changes into a stored table, at a cost that scales with the changes, not the table size."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.session import materialize
from tallyhouse.sources import files
from tallyhouse.sources.warehouse import Transaction

DEFAULT_BUCKETS = 8
MAX_BATCHES_PER_PARTITION = 8
COMPACTION_TARGET_BYTES = 256 << 20

_BYTES_PER_VALUE = 16

CombineFn = Callable[[DataFrame], DataFrame]


def hash_buckets(num_buckets: int, *keys: str) -> str:
    """Return a SQL expression that hash-partitions rows into a fixed number of buckets.

    More buckets reduce write amplification for small changes. The count does not limit parallelism,
    since a large bucket is read and written by many tasks. It is fixed when the table is created.
    """
    return f"pmod(xxhash64({', '.join(keys)}), {int(num_buckets)})"


def upsert(
    transaction: Transaction,
    name: str,
    changes: DataFrame,
    partition_expr: str,
    combine: CombineFn,
) -> set[str]:
    """Merge changes into a table with the same columns, and return the rewritten partitions.

    ``combine`` reduces rows to those that the table should store. It is applied to the changes
    first, and then to the union of that result and the existing rows of the affected partitions.
    """
    observation = Observation()
    partitions_agg = F.collect_set(F.expr(partition_expr)).alias("parts")
    combined_df = materialize(combine(changes).observe(observation, partitions_agg))
    partitions = set(map(str, observation.get["parts"]))
    if name not in transaction:
        transaction.replace_parts(name, combined_df, partition_expr, partitions)
    elif partitions:
        merged_df = combine(combined_df.unionByName(transaction.read(name, partitions)))
        transaction.replace_parts(name, merged_df, partition_expr, partitions)
    return partitions


def upsert_merge_on_read(
    transaction: Transaction,
    name: str,
    changes: DataFrame,
    partition_expr: str,
    combine: CombineFn,
) -> set[str]:
    """Append changes to a table whose readers apply ``combine``; return the affected partitions.

    This is cheaper than ``upsert``. Once a partition has too many batches, the latest ones are
    compacted into one. An older batch is included only when it is no larger than all later batches
    combined, so each row is rewritten a logarithmic number of times.
    """
    partitions = transaction.append_parts(name, changes, partition_expr)
    table = transaction.table(name)
    to_compact = [
        p for p in partitions if len(table.folders[p]) > MAX_BATCHES_PER_PARTITION
    ]
    if retain_counts := {
        p: _count_folders_to_retain(transaction, table.folders[p]) for p in to_compact
    }:
        compacted_df = combine(
            _detach_partition_folders(transaction, name, retain_counts)
        )
        transaction.append_parts(
            name, compacted_df.select(changes.columns), partition_expr
        )
    return partitions


def append_batch(transaction: Transaction, name: str, df: DataFrame) -> None:
    """Append a batch, compacting the latest batches if their total size is below the target."""
    transaction.append(name, df)
    for partition, folders in transaction.table(name).folders.items():
        retain_count = len(folders) - MAX_BATCHES_PER_PARTITION - 1
        if (
            retain_count >= 0
            and sum(_sizes(transaction, folders[retain_count:]))
            < COMPACTION_TARGET_BYTES
        ):
            transaction.append(
                name,
                _detach_partition_folders(transaction, name, {partition: retain_count}),
            )


def distinct_keys_with_broadcast_hint(keys: DataFrame) -> DataFrame:
    """Deduplicate the changed keys, for looking up the affected rows in a stored table.

    A broadcast hint is added if their estimated size is within Spark's broadcast threshold. Without
    it, Spark would only choose a broadcast join after shuffling the whole stored table.
    """
    observation = Observation()
    row_size = sum(
        F.zeroifnull(F.octet_length(key)) + _BYTES_PER_VALUE for key in keys.columns
    )
    distinct_keys = materialize(
        keys.distinct().observe(
            observation, F.zeroifnull(F.sum(row_size)).alias("size")
        )
    )
    threshold = (
        keys.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        F.broadcast(distinct_keys)
        if observation.get["size"] <= threshold
        else distinct_keys
    )


def _sizes(transaction: Transaction, folders: list[str]) -> list[int]:
    return [
        files.get_total_size(transaction.spark, f"{transaction.root}/{folder}")
        for folder in folders
    ]


def _count_folders_to_retain(transaction: Transaction, folders: list[str]) -> int:
    """Count a partition's oldest folders that are each larger than all later ones combined."""
    sizes, count = _sizes(transaction, folders), 0
    while count < len(folders) - 2 and sizes[count] > sum(sizes[count + 1 :]):
        count += 1
    return count


def _detach_partition_folders(
    transaction: Transaction, name: str, retain_counts: Mapping[str, int]
) -> DataFrame:
    """Detach all but each given partition's oldest ``retain_counts`` folders; return the detached rows."""
    table = transaction.table(name)
    retained = {p: table.folders[p][:count] for p, count in retain_counts.items()}
    detached = {p: table.folders[p][count:] for p, count in retain_counts.items()}
    transaction.tables[name.lower()] = replace(table, folders=table.folders | retained)
    return replace(
        transaction, tables={name.lower(): replace(table, folders=detached)}
    ).read(name)
