"""Group near-duplicates into connected components without shuffling every pair in a component."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import batch_by_size
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import join_aggregates

LINK_SCHEMA = "node long, root long"
LINKS_PER_TASK = 1_000_000


def spanning_links(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each node to its component's minimum node."""
    endpoints, nodes = pd.factorize(np.concatenate([one, other]), sort=True)
    roots = merge_roots(
        np.arange(len(nodes)), endpoints[: len(one)], endpoints[len(one) :]
    )
    is_child = roots != np.arange(len(nodes))
    return nodes[is_child], nodes[roots[is_child]]


def merge_roots(roots: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the union-find roots (each component's minimum index) after adding the given edges."""
    roots = roots.copy()
    while (unmerged := roots[one] != roots[other]).any():
        one = roots[one[unmerged]]
        other = roots[other[unmerged]]
        np.minimum.at(roots, np.maximum(one, other), np.minimum(one, other))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def with_component_id(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in the connected component of each ``node``.

    ``root`` identifies a representative node, even if no node in the component has an id. Both
    inputs are read more than once and should be materialised. Each task first reduces its own
    edges locally to cut down the data shuffled in later steps.
    """
    num_tasks = links.count() // LINKS_PER_TASK + 1
    reduced = (
        links.select("node", "root")
        .coalesce(num_tasks)
        .mapInArrow(_reduce_links, LINK_SCHEMA)
    )
    with_roots = nodes.join(
        connected_components(reduced, "node", "root"), "node", "left"
    )
    with_roots = with_roots.withColumn("root", F.coalesce("root", "node"))
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_aggregates(with_roots, component_ids, "root")


def _reduce_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batch_by_size(batches, len, LINKS_PER_TASK):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        yield pa.record_batch(list(spanning_links(*endpoints)), ["node", "root"])
