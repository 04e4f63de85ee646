"""Exact cosine near-duplicate detection for vectors, prefiltered with int8 quantisation.

A unit vector u is represented as ``scale * codes + residual``. By Cauchy-Schwarz, the cosine of u
and v differs from the scaled dot product of their codes by at most ``eu + ev + eu * ev``, where e
is the residual norm. Only pairs that this bound cannot prune are recomputed in double precision.

Vectors are deduplicated and hash-partitioned into blocks. Each task multiplies one pair of blocks
(a tile) and returns a count and one edge per vector, regardless of how many pairs match. The
number of tiles is quadratic in the number of blocks, so tiles are processed in batches to limit
disk usage to a few copies of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.groups import LINK_SCHEMA, merge_roots, with_component_id
from tallyhouse.llm.tables import ScratchTables, join_results, store, with_tiles
from tallyhouse.operators.joins import join_aggregates, union_by_name

BLOCK_VECTORS = 8192
VALUES_PER_BLOCK = 1 << 21
COPIES_AT_ONCE = 8

_MAX_CODE = 127
_STRIP_ROWS = 128
# Allows for rounding error in the scaled dot products and in the bound itself.
_ROUNDING_TOLERANCE = 1e-5


def near_duplicate_vectors(
    vectors: DataFrame,
    key: str = "vec_id",
    vector: str = "embedding",
    threshold: float = 0.9,
) -> DataFrame:
    """Link rows with cosine >= ``threshold`` and add ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other directly linked rows, including equal vectors and duplicate rows.
    ``component_id`` is the minimum id in the connected component, and ``kept`` is true if that is
    the row's own id. Rows with a null id are linked normally but never kept. Vectors that are null,
    empty, zero, or contain a null or non-finite value never match, nor do different dimensions.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    row_id = F.col(key).cast("long")
    rows = vectors.select(row_id.alias("id"), F.col(vector).alias("vector"))
    with ScratchTables(vectors.sparkSession) as scratch:
        distinct = scratch.store(
            rows.filter(_is_finite_nonzero(F.col("vector")))
            .groupBy("vector")
            .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
            .withColumn("node", F.monotonically_increasing_id())
        )
        links = _compare_all_pairs(distinct, threshold, scratch)
        groups = store(
            with_component_id(distinct.select("node", "first_id"), links)
            .join(
                links.groupBy("node").agg(F.sum("linked").alias("linked")),
                "node",
                "left",
            )
            .join(distinct.drop("first_id"), "node")
        )

    def build_output_columns(group: Column) -> dict[str, Column]:
        component_id = F.coalesce(group.component_id, row_id)
        return {
            "n_links": F.zeroifnull(group.copies - 1) + F.zeroifnull(group.linked),
            "component_id": component_id,
            "kept": F.coalesce(row_id == component_id, F.lit(False)),
        }

    return join_results(
        vectors, groups, {"vector": F.col(vector)}, build_output_columns
    )


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return is_finite & F.exists(vector, lambda x: x != 0)


def _compare_all_pairs(
    distinct: DataFrame, threshold: float, scratch: ScratchTables
) -> DataFrame:
    """Return the local ``root`` and ``linked`` row count for each matched ``node`` in each tile."""
    with_dims = distinct.withColumn("dimension", F.size("vector"))
    block_size = F.least(
        F.lit(BLOCK_VECTORS), F.ceil(VALUES_PER_BLOCK / F.col("dimension"))
    )
    counts = with_dims.groupBy("dimension").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    blocks = scratch.store(
        join_aggregates(with_dims, counts, "dimension")
        .groupBy(
            "dimension", "blocks", F.pmod(F.xxhash64("node"), "blocks").alias("block")
        )
        .agg(F.collect_list(F.struct("node", "copies", "vector")).alias("members"))
    )

    def compare_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    links = []
    for start in range(0, counts.agg(F.max("blocks")).first()[0] or 1, COPIES_AT_ONCE):
        tiles = with_tiles(blocks, range(start, start + COPIES_AT_ONCE)).groupBy(
            "dimension", "tile"
        )
        links.append(
            scratch.store(
                tiles.applyInArrow(compare_tile, f"{LINK_SCHEMA}, linked long")
            )
        )
    return union_by_name(links)


class QuantisedVectors:
    """Vectors with their int8 ``codes``, quantisation ``scales`` and residual norm ``errors``."""

    def __init__(self, vectors: np.ndarray) -> None:
        # Scaling by a power of two is lossless and keeps the squares within floating-point range.
        _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
        self.vectors = np.ldexp(vectors.astype(np.float64), -exponents)
        self.norms = np.linalg.norm(self.vectors, axis=1)
        unit_vectors = self.vectors / self.norms[:, None]
        self.scales = np.abs(unit_vectors).max(axis=1) / _MAX_CODE
        self.codes = np.rint(unit_vectors / self.scales[:, None]).astype(np.int8)
        self.errors = np.linalg.norm(
            unit_vectors - self.codes * self.scales[:, None], axis=1
        )

    def candidates(
        self, other: QuantisedVectors, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of all pairs whose cosine could reach the threshold, in row batches."""
        # BLAS multiplies the codes as floats, which is exact as long as the sums fit the mantissa.
        fits_float32 = self.codes.shape[1] * _MAX_CODE**2 < 1 << 24
        as_floats = partial(
            np.asarray, dtype=np.float32 if fits_float32 else np.float64
        )
        columns = as_floats(other.codes.T)
        column_scales = as_floats(other.scales)
        for start in range(0, len(self.codes), _STRIP_ROWS):
            batch = slice(start, start + _STRIP_ROWS)
            products = as_floats(self.codes[batch]) @ columns
            products *= column_scales
            scales = self.scales[batch, None]
            errors = self.errors[batch, None]
            cutoffs = threshold - _ROUNDING_TOLERANCE - errors
            row_bounds = (
                products.max(1, keepdims=True) * scales
                + (1 + errors) * other.errors.max()
            )
            rows = np.flatnonzero(row_bounds >= cutoffs)
            pair_bounds = (
                products[rows] * scales[rows] + (1 + errors[rows]) * other.errors
            )
            left_idx, right_idx = np.nonzero(pair_bounds >= cutoffs[rows])
            yield rows[left_idx] + start, right_idx

    def cosines(
        self, left_idx: np.ndarray, other: QuantisedVectors, right_idx: np.ndarray
    ) -> np.ndarray:
        """Compute the cosine similarity of the given index pairs in double precision."""
        dots = np.empty(len(left_idx))
        step = VALUES_PER_BLOCK // self.vectors.shape[1] + 1
        for batch in (
            slice(start, start + step) for start in range(0, len(left_idx), step)
        ):
            dots[batch] = np.vecdot(
                self.vectors[left_idx[batch]], other.vectors[right_idx[batch]]
            )
        return dots / (self.norms[left_idx] * other.norms[right_idx])


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    members = tile["members"].combine_chunks()
    is_diagonal = tile["diagonal"][0].as_py()
    nodes, copies, vectors = members.flatten().flatten()
    nodes = nodes.to_numpy()
    copies = copies.to_numpy()
    vectors = vectors.flatten().to_numpy().reshape(len(nodes), -1)
    roots = np.arange(len(nodes))
    link_counts = np.zeros(len(nodes), np.int64)

    if is_diagonal or len(members) == 2:
        right_offset = 0 if is_diagonal else len(members[0])
        right = QuantisedVectors(vectors[right_offset:])
        left = right if is_diagonal else QuantisedVectors(vectors[:right_offset])
        for left_idx, right_idx in left.candidates(right, threshold):
            in_upper_triangle = left_idx < right_idx + right_offset
            left_idx = left_idx[in_upper_triangle]
            right_idx = right_idx[in_upper_triangle]
            is_match = left.cosines(left_idx, right, right_idx) >= threshold
            left_idx = left_idx[is_match]
            right_idx = right_idx[is_match] + right_offset
            np.add.at(link_counts, left_idx, copies[right_idx])
            np.add.at(link_counts, right_idx, copies[left_idx])
            roots = merge_roots(roots, left_idx, right_idx)
    return pa.table(
        {"node": nodes, "root": nodes[roots], "linked": link_counts}
    ).filter(link_counts > 0)
