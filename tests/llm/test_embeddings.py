"""Test near-duplicate vector grouping against brute-force pairwise cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm import embeddings, queries
from tallyhouse.llm.embeddings import QuantisedVectors, near_duplicate_vectors
from tests.helpers import make_df
from tests.llm.samples import (
    collect_row_counts,
    read_rows,
    component_min_ids,
    with_conflicting_columns,
)

COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def cosines(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


def expected_components(ids, vectors):
    adjacency = cosines(np.array(vectors, np.float64)) >= 0.9
    component_ids = component_min_ids(ids, np.argwhere(adjacency).tolist())
    return Counter(
        zip(
            ids,
            (adjacency.sum(1) - 1).tolist(),
            component_ids,
            map(int.__eq__, ids, component_ids),
        )
    )


def run_vector_dedup(spark, rows):
    df = make_df(spark, "vec_id long, embedding array<double>", rows).repartition(3)
    return collect_row_counts(
        near_duplicate_vectors(with_conflicting_columns(df)), *COLUMNS
    )


def test_sample_vectors_match_reference_components(spark, data_root):
    dataset_dir = str(data_root / "sf0.1")
    rows = read_rows(dataset_dir, "embeddings")
    expected = expected_components(
        [row["vec_id"] for row in rows], [row["embedding"] for row in rows]
    )
    assert (
        Counter(map(tuple, queries.embedding_groups(spark, dataset_dir).collect()))
        == expected
    )


def test_groups_near_threshold_pairs_and_many_duplicates_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(embeddings, "COPIES_AT_ONCE", 4)
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.normal(size=(20, 16)), 15, axis=0) + rng.normal(
        0, 0.36, (300, 16)
    )
    vectors = [*vectors.tolist(), *[vectors[7].tolist()] * 150]
    ids = rng.permutation(len(vectors)).tolist()
    assert run_vector_dedup(spark, zip(ids, vectors)) == expected_components(
        ids, vectors
    )


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_quantisation_bound_prunes_pairs_without_false_negatives(dimension):
    vectors = np.random.default_rng(dimension).standard_t(3, (300, dimension))
    similarities = cosines(vectors)
    quantised = QuantisedVectors(vectors)
    threshold = np.quantile(similarities, 0.99)
    is_candidate = np.zeros(similarities.shape, bool)
    for left, right in quantised.candidates(quantised, threshold):
        is_candidate[left, right] = True
    assert is_candidate[similarities >= threshold].all()
    assert not is_candidate[similarities < threshold - 5 * quantised.errors.max()].any()


def test_handles_edge_case_vectors(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK_VECTORS", 1)
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [2.0, 0.1]),
        (21, [1e300, 1e298]),
    ]
    rows += [
        (22, [1e-320, 0.0]),
        (23, [1.0, 0.0, 0.0]),
        (24, [-1.0, 0.0]),
        (None, [0.0, 1.0]),
    ]
    assert run_vector_dedup(spark, [*enumerate(invalid_vectors), *rows]) == {
        **{
            (vec_id, 0, vec_id, True): 1
            for vec_id in [*range(len(invalid_vectors)), 23, 24]
        },
        (20, 4, 20, True): 2,
        **{(vec_id, 4, 20, False): 1 for vec_id in (None, 21, 22)},
        (None, 0, None, False): 1,
    }


def test_handles_empty_input(spark):
    assert not run_vector_dedup(spark, [])
