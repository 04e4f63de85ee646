"""Tests for substring deduplication against a brute-force sliding window reference."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import parcels, prefix_doubling, queries, stretches
from tallyhouse.llm.substrings import remove_repeated_substrings
from tests.helpers import assert_rows_equal
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    random_text,
    collect_row_counts,
)

COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept")


def expected_removals(rows, min_bytes=50):
    documents = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen, expected = {}, Counter()
    for doc_id, sort_key, data in sorted(documents, key=lambda document: document[1]):
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_bytes + 1):
            if (
                first_seen.setdefault(data[start : start + min_bytes], sort_key)
                < sort_key
            ):
                removal_mask[start : start + min_bytes] = b"\1" * min_bytes
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        kept_bytes = b"".join(
            data[slice(*match.span())] for match in re.finditer(b"\0+", removal_mask)
        )
        expected[doc_id, len(data), len(data) - len(kept_bytes), spans, kept_bytes] += 1
    return expected


def assert_removals(spark, rows, min_bytes=50):
    deduplicated_df = remove_repeated_substrings(
        make_documents_df(spark, rows), min_bytes=min_bytes
    )
    assert collect_row_counts(deduplicated_df, *COLUMNS) == expected_removals(
        rows, min_bytes
    )


def test_removals_match_reference_on_sample_documents(spark, data_dir, given_texts):
    expected = [
        (*id_and_counts, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *id_and_counts, spans, kept_bytes in expected_removals(given_texts)
    ]
    assert_rows_equal(queries.substring_dedup(spark, data_dir), expected)


@pytest.mark.parametrize("size, fan_out", [(8, 3), (29, 512), (50, 512)])
def test_removes_overlapping_duplicates_across_partitions(
    spark, many_partitions, monkeypatch, size, fan_out
):
    monkeypatch.setattr(parcels, "FAN_OUT", fan_out)
    monkeypatch.setattr(prefix_doubling, "SLAB_POSITIONS", 400)
    monkeypatch.setattr(stretches, "TEXT_BYTES_PER_GROUP", 1000)
    rng = random.Random(size)
    texts = ["".join(rng.choices("abcé", k=600)), "ab" * 300, "a" * 200]
    for _ in range(50):
        parts = [
            text[rng.randrange(len(text)) :][:300] for text in rng.sample(texts, 2)
        ]
        texts.append(apply_random_edits("x".join(parts), rng.randint(0, 9), rng) + "x")
    assert_removals(
        spark, list(zip(rng.sample(range(-50, 50), len(texts)), texts)), size
    )


def test_handles_edge_case_rows(spark):
    text_a, text_b, text_c = (random_text(seed, 30) for seed in range(3))
    long_text = random_text("long", 150_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (5, text_a),
        (5, text_a),
        (5, f"{text_a}!"),
    ]
    rows += [
        (6, text_a[:49]),
        (7, text_a[1:51]),
        (8, f"é{text_b}"),
        (9, f"ũ{text_b}"),
        (10, text_c + text_c),
    ]
    rows += [
        (None, text_a),
        (None, random_text(9, 30)),
        (11, text_a[-30:] + f"é{text_b}"[:30]),
    ]
    rows += [
        (12, long_text),
        (13, f"{long_text[:400_000]}#{long_text[400_000:]}"),
        (14, text_a[:50] + text_b[:50]),
    ]
    assert_removals(spark, rows)


def test_matches_do_not_span_document_boundaries(spark):
    text_a = random_text(1, 30)
    text_b = random_text(2, 30)
    boundary_text = text_a[-25:] + text_b[:25]
    assert_removals(
        spark,
        list(
            enumerate(
                [
                    text_a,
                    text_b,
                    f"{text_a}!",
                    f"{text_b}!",
                    boundary_text,
                    f"{boundary_text}!",
                ]
            )
        ),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, random_text(1, 50)), (2, random_text(2, 50))]]
)
def test_handles_input_without_duplicates(spark, rows):
    assert_removals(spark, rows)


def test_prefix_lengths_at_most_double_up_to_window_size():
    assert prefix_doubling.prefix_lengths(50) == [7, 13, 25, 50]


def test_shuffle_serialization_round_trips_full_int64_range():
    destinations = np.array([300, 2, 300, 2])
    route = parcels.ShuffleRoute(400)
    columns = [np.array([5, 1, 9, 0]), np.array([-(2**63), 0, 2**63 - 1, -1])]
    packed_table = pa.table(route.post(destinations, *columns))
    assert packed_table["to"].to_pylist() == [2, 300]
    assert np.array_equal(
        parcels.unpack_parcels(packed_table[1:]),
        [column[destinations == 300] for column in columns],
    )
    assert len(route.post(destinations[:0], destinations[:0])) == 0


def test_shuffle_pass_count_increases_with_hop_count():
    assert [
        parcels.ShuffleRoute(num_groups).hops
        for num_groups in (512, 513, 512**2, 512**2 + 1)
    ] == [1, 2, 2, 3]
    assert [
        parcels.count_shuffle_passes(10**12, 10**12, num_groups)
        for num_groups in (1, 10**4)
    ] == [2, 4]
    assert (
        parcels.count_shuffle_passes(10**6, 10**3)
        == parcels.count_shuffle_passes(0, 0)
        == 1
    )
