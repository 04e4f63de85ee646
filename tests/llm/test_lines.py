"""Tests for line deduplication against a brute-force pairwise edit distance reference."""

import random
from collections import Counter
from functools import cache

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import line_buckets, lines, queries
from tallyhouse.llm.edit_distance import is_within_edit_distance
from tallyhouse.llm.lines import deduplicate_lines
from tests.llm.samples import (
    make_documents_df,
    apply_random_edits,
    random_text,
    collect_row_counts,
)

COLUMNS = ("doc_id", "text", "n_lines", "n_repeated", "n_similar")


@cache
def distance(one, other):
    row = list(range(len(other) + 1))
    for i, left_char in enumerate(one, 1):
        previous_row, row = row, [i]
        for j, right_char in enumerate(other):
            row.append(
                min(
                    previous_row[j] + (left_char != right_char),
                    previous_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def expected_line_dedup(rows, max_edits, min_chars):
    def is_near_duplicate(one, other):
        shorter, longer = sorted([len(one), len(other)])
        return (
            shorter >= max(min_chars, longer - max_edits)
            and distance(one, other) <= max_edits
        )

    seen, expected = set(), Counter()
    for doc_id, text in sorted(rows):
        statuses = []
        for line in text.split("\n"):
            if not line.strip() or line in seen:
                statuses.append("repeated" if line.strip() else "blank")
            else:
                statuses.append(
                    "similar"
                    if any(is_near_duplicate(line, seen_line) for seen_line in seen)
                    else "new"
                )
            seen.add(line)
        retained_lines = [
            line
            for line, status in zip(text.split("\n"), statuses)
            if status in ("blank", "new")
        ]
        counts = (
            len(statuses) - statuses.count("blank"),
            statuses.count("repeated"),
            statuses.count("similar"),
        )
        expected[doc_id, "\n".join(retained_lines), *counts] += 1
    return expected


def test_banded_edit_distance_matches_full_levenshtein():
    rng = random.Random(1)
    for _ in range(3000):
        original = "".join(rng.choices("abé", k=rng.randint(0, 14)))
        edited = apply_random_edits(original, rng.randint(0, 7), rng)
        limit = rng.randint(0, 5)
        assert is_within_edit_distance(original, edited, limit) == (
            distance(original, edited) <= limit
        ), (original, edited)


@pytest.mark.parametrize(
    "max_edits, block_lines", [(0, 512), (1, 512), (2, 3), (3, 512), (4, 4)]
)
def test_deduplicates_across_length_bucket_boundaries(
    spark, monkeypatch, max_edits, block_lines
):
    monkeypatch.setattr(line_buckets, "BLOCK_LINES", block_lines)
    rng = random.Random(max_edits)
    lengths = [5, 6, 9, 12, 20, 16 * (max_edits + 1), 18 * (max_edits + 1)]
    originals = ["".join(rng.choices("abcé", k=length)) for length in lengths]
    pool = [
        apply_random_edits(line, rng.randint(0, max_edits + 3), rng)
        for line in originals * 16
    ]
    pool += [""] * 4
    rows = [
        (doc_id, "\n".join(rng.choices(pool, k=5)))
        for doc_id in rng.sample(range(-9, 99), 45)
    ]
    expected = expected_line_dedup(rows, max_edits, 6)
    assert not max_edits or sum(row[-1] for row in expected) > 10
    deduplicated_df = deduplicate_lines(
        make_documents_df(spark, rows), max_edits=max_edits, min_chars=6
    )
    assert collect_row_counts(deduplicated_df, *COLUMNS) == expected


def test_edit_distance_counts_characters_not_bytes(spark):
    rng = random.Random(7)
    letters = "aé語\N{GRINNING FACE}\N{ZERO WIDTH NO-BREAK SPACE}"
    originals = ["".join(rng.choices(letters, k=length)) for length in (9, 31, 33, 64)]
    rows = list(
        enumerate(
            apply_random_edits(line, rng.randint(0, 5), rng) for line in originals * 20
        )
    )
    expected = expected_line_dedup(rows, 3, 32)
    assert sum(row[-1] for row in expected) > 10
    assert (
        collect_row_counts(deduplicate_lines(make_documents_df(spark, rows)), *COLUMNS)
        == expected
    )


def test_handles_edge_case_rows(spark):
    long_text = random_text("long", 200_000)
    many_lines = "\n".join(f"{number % 1000}" for number in range(100_000))
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "twin"),
        (4, "twin"),
        (None, "twin\nlast"),
    ]
    rows += [
        (4, "same id"),
        (5, long_text),
        (6, f"{long_text[:9]}#{long_text[9:-9]}{long_text[-8:]}\nend"),
        (7, many_lines),
    ]
    assert collect_row_counts(
        deduplicate_lines(make_documents_df(spark, rows)), *COLUMNS
    ) == {
        (1, None, 0, 0, 0): 1,
        (2, "", 0, 0, 0): 1,
        (3, " \n", 0, 0, 0): 1,
        (4, "twin", 1, 0, 0): 2,
        (None, "last", 2, 1, 0): 1,
        (4, "same id", 1, 0, 0): 1,
        (5, long_text, 1, 0, 0): 1,
        (6, "end", 2, 0, 1): 1,
        (7, "\n".join(map(str, range(1000))), 100_000, 99_000, 0): 1,
    }


def test_keeps_only_first_of_near_duplicate_templated_lines(spark, many_partitions):
    rows = [(n, f"This page was served by machine number {n:04d}") for n in range(3000)]
    non_empty_df = deduplicate_lines(make_documents_df(spark, rows)).filter(
        "text != ''"
    )
    assert collect_row_counts(non_empty_df, "doc_id") == {(0,): 1}


@pytest.mark.parametrize(
    "letters, size", [("0123456789abcdef", 24), ("abcdefghijklmnopqrst", 7)]
)
def test_splits_skewed_bucket_without_missing_pairs(spark, monkeypatch, letters, size):
    def verify_spy(entries_df, max_edits, original_verify=lines._verify):
        avg_block_counts.append(entries_df.agg(F.avg("blocks")).first()[0])
        return original_verify(entries_df, max_edits)

    monkeypatch.setattr(line_buckets, "BLOCK_LINES", 16)
    monkeypatch.setattr(lines, "_verify", verify_spy)
    rng, avg_block_counts = random.Random(size), []
    texts = [
        f"{random_text(0, 14)} {''.join(rng.choices(letters, k=size))}."
        for _ in range(500)
    ]
    texts += [
        text[:-30] + apply_random_edits(text[-30:], rng.randint(1, 4), rng)
        for text in texts[:200]
    ]
    texts += [
        apply_random_edits(text, rng.randint(1, 4), rng) for text in texts[400:600]
    ]
    duplicate_ids = {
        n
        for n, text in enumerate(texts)
        if any(is_within_edit_distance(text, t, 3) for t in texts[:n])
    }
    deduplicated_df = deduplicate_lines(make_documents_df(spark, enumerate(texts)))
    assert {
        row.doc_id for row in deduplicated_df.collect() if not row.text
    } == duplicate_ids
    assert avg_block_counts[0] < len(texts) / 16 / 10


def test_removes_duplicate_lines_from_sample_documents(spark, data_dir, given_texts):
    rows = queries.line_dedup(spark, data_dir).collect()
    input_lines = [
        line for _, text in given_texts for line in text.split("\n") if line.strip()
    ]
    output_lines = [
        line for row in rows for line in row.text.split("\n") if line.strip()
    ]
    assert len(rows) == len(given_texts)
    assert sum(row.n_repeated for row in rows) == len(input_lines) - len(
        set(input_lines)
    )
    assert (
        len(output_lines)
        == len(set(output_lines))
        == len(set(input_lines)) - sum(row.n_similar for row in rows)
    )
    for removed_line in set(input_lines) - set(output_lines):
        assert any(
            line != removed_line and is_within_edit_distance(line, removed_line, 3)
            for line in input_lines
        )


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="max_edits"):
        deduplicate_lines(make_documents_df(spark, []), max_edits=5, min_chars=5)
