"""Tests for fingerprints and groups against a reference SimHash and pairwise Hamming distances."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tallyhouse.llm import groups, queries, simhash
from tallyhouse.llm.gray_index import GrayIndex, with_gray_rank
from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    hamming_links,
    near_duplicate_groups,
)
from tallyhouse.llm.tables import ScratchTables
from tests.helpers import assert_rows_equal, make_df
from tests.llm.samples import (
    make_documents_df,
    random_text,
    collect_row_counts,
    component_min_ids,
)


def reference_simhash(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - 3, 1) if words else 0)
    hashes = [
        xxhash.xxh64(b" ".join(words[start : start + 4]), seed=42).intdigest()
        for start in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def close_pairs(fingerprints, radius):
    fingerprints = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius
    ).tolist()


def signed(code):
    return code - (code >> 63 << 64)


def clustered_codes(seed, count):
    rng = random.Random(seed)
    fingerprints = [0, (1 << 64) - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 6, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(fingerprints))


def expected_groups(rows):
    doc_ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_simhash(text) for _, text in rows]
    return list(
        zip(
            doc_ids,
            fingerprints,
            component_min_ids(doc_ids, close_pairs(fingerprints, 4)),
        )
    )


def test_groups_match_reference_on_sample_documents(spark, data_dir, given_texts):
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in expected_groups(given_texts)
    ]
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert_rows_equal(queries.simhash_groups(spark, data_dir), expected)


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 150_000)
    rows = [(5, None), (6, ""), (7, " \t\n"), (8, "One"), (9, "one\x0b")]
    rows += [(10, "É b"), (11, "é b")]
    rows += [
        (12, "a\xa0b c"),
        (13, long_text),
        (2, f"{long_text} more"),
        (3, "twin"),
        (3, "twin"),
    ]
    rows += [
        (3, "same id"),
        (None, "twin"),
        (None, "all alone"),
        (14, f"a{' ' * 600_000}b"),
    ]
    expected = [
        (doc_id, signed(fingerprint), group_id)
        for doc_id, fingerprint, group_id in expected_groups(rows)
    ]
    assert_rows_equal(near_duplicate_groups(make_documents_df(spark, rows)), expected)


def test_keeps_exactly_one_row_per_group(spark):
    rows = [
        (4, "twin"),
        (3, "twin"),
        (3, "twin"),
        (3, "TWIN"),
        (3, "same id"),
        (None, "twin"),
    ]
    rows += [(None, "all alone"), (8, None), (9, "")]
    row_counts = collect_row_counts(
        drop_near_duplicates(make_documents_df(spark, rows)), "doc_id", "text"
    )
    actual = [(doc_id, text and text.lower()) for doc_id, text in row_counts.elements()]
    assert_rows_equal(
        actual, [(3, "twin"), (3, "same id"), (None, "all alone"), (8, None)]
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_neighbours_in_gray_order_differ_in_one_bit(spark):
    ranked_rows = with_gray_rank(spark.range(256), "id").orderBy("gray_rank").collect()
    assert [row.id for row in ranked_rows] == [rank ^ rank >> 1 for rank in range(256)]


@pytest.mark.parametrize("radius", [0, 4, 9])
def test_index_search_matches_brute_force_scan_per_tree(radius):
    fingerprints = np.array(clustered_codes(radius, 1200), np.uint64)
    tree_sizes = np.array([1, 5, len(fingerprints) - 70, 64])
    tree_ids = np.repeat(np.arange(len(tree_sizes)), tree_sizes)
    actual = [
        pair
        for batch in GrayIndex(fingerprints, tree_sizes).search(
            fingerprints, tree_ids, radius
        )
        for pair in zip(*batch)
    ]
    expected = [
        (fingerprints[i], fingerprints[j])
        for i, j in close_pairs(fingerprints, radius)
        if tree_ids[i] == tree_ids[j]
    ]
    assert sorted(actual) == expected


@pytest.mark.parametrize("count", [10, 10**8, 10**12])
def test_at_least_one_shard_mask_excludes_all_differing_bits(count):
    masks = simhash.shard_masks(4, count)
    for bits in combinations(range(0, 64, 3), 4):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_merges_groups_across_blocks_and_tasks(spark, many_partitions, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK_SIZE", 4)
    monkeypatch.setattr(groups, "LINKS_PER_TASK", 100)
    fingerprints = clustered_codes(1, 300)
    nodes_df = make_df(
        spark, "first_id long, node long", enumerate(map(signed, fingerprints))
    )
    with ScratchTables(spark) as scratch:
        components_df = groups.with_component_id(
            nodes_df, scratch.store(hamming_links(nodes_df, 4, scratch))
        )
        expected = component_min_ids(
            range(len(fingerprints)), close_pairs(fingerprints, 4)
        )
        assert_rows_equal(
            components_df.select("first_id", "component_id"), enumerate(expected)
        )
