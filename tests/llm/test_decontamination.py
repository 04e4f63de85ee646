"""Test benchmark contamination matching against a brute-force scan of every position."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import decontamination, queries
from tallyhouse.llm.decontamination import (
    find_matches,
    build_postings,
    score_contamination,
)
from tests.helpers import assert_rows_equal, make_df
from tests.llm.samples import (
    make_documents_df,
    random_text,
    collect_row_counts,
    read_rows,
)

SCORE_COLUMNS = ("n_words", "n_hit", "n_near", "item_ids", "contaminated")


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def make_reference_scorer(items, size=13, slop=2):
    windows_by_first_word = defaultdict(list)
    for item_id, words in ((item_id, split_words(text)) for item_id, text in items):
        for offset in range(max(len(words) - size + 1, 1) if words else 0):
            windows_by_first_word[words[offset]].append(
                (item_id, words[offset : offset + size])
            )

    def score(text):
        words = split_words(text)
        hit_positions = set()
        near_positions = set()
        matched_ids = set()
        for start, word in enumerate(words):
            for item_id, window in windows_by_first_word.get(word, ()):
                remaining = iter(words[start : start + len(window) + slop])
                if all(window_word in remaining for window_word in window):
                    end = min(start + len(window) + slop, len(words)) - len(
                        [*remaining]
                    )
                    near_positions.update(range(start, end))
                    if end - start == len(window):
                        hit_positions.update(range(start, end))
                        matched_ids.add(item_id)
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        return (
            len(words),
            len(hit_positions),
            len(near_positions),
            tuple(sorted(matched_ids - {None})),
            contaminated,
        )

    return score


def make_benchmark_df(spark, items):
    return make_df(spark, "item_id long, text string", items)


def assert_scores(spark, rows, items, size=13):
    documents_df = make_documents_df(spark, rows)
    score = make_reference_scorer(items, size)
    scored_df = score_contamination(
        documents_df, make_benchmark_df(spark, items), window_words=size
    )
    assert collect_row_counts(scored_df, "doc_id", *SCORE_COLUMNS) == Counter(
        (doc_id, *score(text)) for doc_id, text in rows
    )


def test_sample_documents_match_reference_scores(spark, data_root):
    dataset_dir = str(data_root / "sf0.001")
    score = make_reference_scorer(
        (row["item_id"], row["text"]) for row in read_rows(dataset_dir, "benchmark")
    )
    expected = []
    for row in read_rows(dataset_dir, "documents"):
        n_words, n_hit, n_near, item_ids, contaminated = score(row["text"])
        item_ids_hash = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                n_hit,
                len(item_ids),
                item_ids_hash,
                contaminated,
                n_near,
            )
        )
    assert any(row[5] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, dataset_dir), expected)


def test_handles_edge_case_documents_and_items(spark):
    passage = random_text("item", 13)
    items = [
        (10, passage),
        (9, passage),
        (9, passage),
        (None, "Élan vital"),
        (3, "Solo"),
    ]
    rows = [
        (1, None),
        (2, ""),
        (3, passage.upper().replace(" ", ", ")),
        (4, f"{passage} {random_text(4, 247)}"),
        (5, f"{passage} {random_text(5, 248)}"),
        (6, f"{random_text(6, 200_000)} {passage}"),
        (7, passage.rpartition(" ")[0]),
        (8, "solo"),
        (8, "solo"),
        (8, "élan vital"),
        (None, "Élan_VITAL"),
    ]
    assert_scores(spark, rows, [*items, (4, None), (5, "?!")])


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_scores_dense_overlaps_with_small_vocabulary(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(decontamination, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(broadcast_bytes)
    rows, items = (
        [
            (n, " ".join(rng.choices("abcd", k=rng.randint(2, max_words))))
            for n in range(count)
        ]
        for count, max_words in ((40, 40), (8, 9))
    )
    assert_scores(spark, rows, items, size=5)


def test_matches_report_start_position_and_inserted_word_count(spark):
    texts = [
        "so red fox runs",
        "red old fox runs",
        "red a b c fox runs",
        "fox red runs",
    ]
    documents_df = make_documents_df(spark, enumerate(texts))
    benchmark_df = make_benchmark_df(spark, [(7, "Red fox runs")])
    matches_df = find_matches(documents_df, build_postings(documents_df), benchmark_df)
    assert_rows_equal(matches_df.drop("version"), [(0, 7, 1, 3, 0), (1, 7, 0, 3, 1)])


@pytest.mark.parametrize("rows, items", [([], [(1, "word")]), ([(1, "two words")], [])])
def test_handles_empty_input(spark, rows, items):
    assert_scores(spark, rows, items)
