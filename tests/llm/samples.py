"""Synthetic text and small DataFrames for the corpus operator tests."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import make_df

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = "doc version _found _group node root high low bytes start id vector line a.b".split()


def read_rows(data_dir: str, table: str) -> list[dict]:
    """Read a Parquet table from a data directory without Spark."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add the conflicting columns, each with its own name as its value."""
    return df.select("*", *[F.lit(name).alias(name) for name in CONFLICTING_COLUMNS])


def make_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a (doc_id, text, lang) DataFrame with three partitions and the conflicting columns."""
    df = make_df(spark, "doc_id long, text string, lang string", rows)
    return with_conflicting_columns(df.repartition(3))


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Assert that the conflicting columns are preserved, then count rows by the given columns."""
    rows = df.collect()
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return Counter(tuple(_to_hashable(row[name]) for name in columns) for row in rows)


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> str:
    """Generate random words. Texts from different seeds share no long passage."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def apply_random_edits(
    text: str, num_edits: int, rng: random.Random, alphabet: str = "abé"
) -> str:
    """Apply random character insertions, deletions and substitutions to a text."""
    for _ in range(num_edits):
        index = rng.randrange(len(text) + 1)
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )
    return text


def component_min_indices(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Return the smallest index in each node's connected component, using union-find."""
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return [find_root(node) for node in range(num_nodes)]


def component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest non-null id in each node's connected component. Edges are index pairs."""
    roots = component_min_indices(len(ids), edges)
    min_id_by_root = {}
    for root, node_id in zip(roots, ids):
        if node_id is not None:
            min_id_by_root[root] = min(node_id, min_id_by_root.get(root, node_id))
    return [min_id_by_root.get(root) for root in roots]


def _to_hashable(value: object) -> object:
    return (
        tuple(map(_to_hashable, value)) if isinstance(value, (list, tuple)) else value
    )
