"""Detect benchmark text in a corpus with a positional inverted index, using only Spark SQL.

The index stores a posting for every word in the corpus and can be reused across benchmarks. Each
window (word n-gram) of a benchmark item is looked up by its rarest words, the anchor terms. Their
postings are shifted by their offsets in the window and intersected on document and start position.
The few remaining candidates are then verified against the full window.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    ScratchTables,
    join_results,
    document_join_keys,
    document_key,
    store,
)
from tallyhouse.operators.joins import join_aggregates

# Matches a word in ASCII-lowercased text: ASCII letters, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_ANCHOR_TERMS = 3
BROADCAST_BYTES = 32 << 20

_ROW_BYTES = 64
_STARTS_PER_CELL = 16


def tokenize_words(text: Column | str) -> Column:
    """Split text into an ordered array of words, lowercasing only A to Z; null for null input."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(WORD), 0)


def build_postings(
    documents: DataFrame, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build the index: one row per word occurrence, with its ``term`` and zero-based ``position``.

    The index is partitioned by document, which avoids both a shuffle and skew from frequent terms.
    """
    # Project the key first; in the same select as posexplode it would be recomputed for every word.
    keyed = documents.select(*document_key(key, text), F.col(text).alias("text"))
    return keyed.select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(tokenize_words("text")).alias("position", "term"),
    )


def find_matches(
    documents: DataFrame,
    index: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_words: int = 13,
    slop: int = 2,
) -> DataFrame:
    """Find occurrences of benchmark windows in the documents, using their stored postings.

    The benchmark has the columns ``item_id`` and ``text``. A window is ``window_words`` consecutive
    words of an item, or the whole item if it is shorter. A match contains the window's words in
    order with at most ``slop`` intervening words. Each result row has the document key,
    ``item_id``, ``start`` (position of the first word), ``n_words`` (window length) and ``gaps``
    (number of intervening words: 0 for an exact phrase, more for a proximity match).
    """
    with ScratchTables(documents.sparkSession) as scratch:
        windows = scratch.store(_build_windows(benchmark, window_words))
        anchors = scratch.store(_select_anchor_terms(windows, index))
        candidates = scratch.store(_intersect_postings(index, anchors, slop))

        starts = candidates.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            F.collect_set("start").alias("starts")
        )
        texts = documents.select(*document_key(key, text), F.col(text).alias("text"))
        contexts = (
            join_aggregates(texts, starts, *DOCUMENT_KEY_COLUMNS, how="inner")
            .select(
                *DOCUMENT_KEY_COLUMNS,
                "starts",
                tokenize_words("text").alias("all_words"),
            )
            .select(
                *DOCUMENT_KEY_COLUMNS, F.inline(_extract_contexts(window_words + slop))
            )
            .dropDuplicates([*DOCUMENT_KEY_COLUMNS, "start"])
        )
        joined = candidates.join(contexts, [*DOCUMENT_KEY_COLUMNS, "start"]).join(
            windows, "window"
        )
        length = F.size("words").alias("n_words")
        gaps = _count_gaps().alias("gaps")
        matches = joined.select(*DOCUMENT_KEY_COLUMNS, "item_id", "start", length, gaps)
        return store(matches.filter(F.col("gaps") <= slop).distinct())


def score_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    window_words: int = 13,
    slop: int = 2,
    min_percent: int = 5,
) -> DataFrame:
    """Add document-level benchmark contamination metrics.

    Of a document's ``n_words`` words, ``n_hit`` are covered by an exact window match and ``n_near``
    by an exact or proximity match. ``item_ids`` is the sorted list of items with an exact match.
    ``contaminated`` is true if ``n_hit`` is positive and at least ``min_percent`` of ``n_words``.

    Null and empty texts have no words, in both documents and items. Duplicate items count once. An
    item with a null id contributes to the counts but is omitted from ``item_ids``.
    """
    with ScratchTables(documents.sparkSession) as scratch:
        index = scratch.store(build_postings(documents, key, text))
        matches = find_matches(
            documents, index, benchmark, key, text, window_words, slop
        )
        is_exact = F.col("gaps") == 0
        end = F.col("start") + F.col("n_words") + F.col("gaps") - 1
        hits = (
            matches.withColumn("position", F.explode(F.sequence("start", end)))
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(
                F.size(F.collect_set(F.when(is_exact, F.col("position")))).alias(
                    "n_hit"
                ),
                F.size(F.collect_set("position")).alias("n_near"),
                F.array_sort(F.collect_set(F.when(is_exact, F.col("item_id")))).alias(
                    "item_ids"
                ),
            )
        )
        word_counts = index.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
            (F.max("position") + 1).alias("n_words")
        )
        scores = store(word_counts.join(hits, DOCUMENT_KEY_COLUMNS, "left"))

    def build_score_columns(score: Column) -> dict[str, Column]:
        counts = {
            name: F.zeroifnull(score[name]).cast("long")
            for name in ("n_words", "n_hit", "n_near")
        }
        meets_threshold = counts["n_hit"] * 100 >= counts["n_words"] * min_percent
        item_ids = F.coalesce(score.item_ids, F.array())
        return counts | {
            "item_ids": item_ids,
            "contaminated": (counts["n_hit"] > 0) & meets_threshold,
        }

    return join_results(
        documents, scores, document_join_keys(key, text), build_score_columns
    )


def _build_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Return each item's distinct windows, with their ``words`` and a hash of them as ``window``."""
    items = benchmark.select("item_id", tokenize_words("text").alias("all")).filter(
        F.size("all") > 0
    )
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    words = F.explode(F.transform(starts, lambda start: F.slice("all", start, size)))
    windows = items.select("item_id", words.alias("words")).distinct()
    return windows.withColumn("window", F.xxhash64("words"))


def _select_anchor_terms(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Select each window's rarest corpus terms, with ``offset``, ``rank`` and the anchor count."""
    terms = windows.select(
        "window", F.posexplode("words").alias("offset", "term")
    ).distinct()
    query_terms = _broadcast_if_small(terms.select("term").distinct())
    frequencies = index.join(query_terms, "term", "semi").groupBy("term").count()
    by_frequency = F.array_sort(
        F.collect_list(F.struct(F.zeroifnull("count"), "offset", "term"))
    )
    return (
        join_aggregates(terms, frequencies, "term")
        .groupBy("window")
        .agg(F.slice(by_frequency, 1, MAX_ANCHOR_TERMS).alias("rarest"))
        .select("*", F.posexplode("rarest").alias("rank", "entry"))
        .select(
            "window",
            F.size("rarest").alias("lists"),
            "rank",
            "entry.offset",
            "entry.term",
        )
    )


def _intersect_postings(index: DataFrame, anchors: DataFrame, slop: int) -> DataFrame:
    """Find candidate starts by intersecting the offset-adjusted postings of each window's anchors.

    With slop, a posting allows several adjacent starts. These are encoded as one bitmask per
    ``cell``, a fixed-size bucket of start positions.
    """
    max_start = F.col("position") - F.col("offset")
    cell = F.col("cell")
    min_start = F.greatest(max_start - slop, F.lit(0))
    cells = F.sequence(
        min_start - min_start % _STARTS_PER_CELL, max_start, F.lit(_STARTS_PER_CELL)
    )
    low = F.greatest(min_start, cell)
    high = F.least(max_start + 1, cell + _STARTS_PER_CELL)
    start_mask = _bit_mask(high - cell) - _bit_mask(low - cell)

    def build_anchor_mask(rank: int) -> Column:
        default_mask = F.when(F.col("lists") <= rank, -1).otherwise(0)
        return F.bit_or(
            F.when(F.col("rank") == rank, start_mask).otherwise(default_mask)
        )

    def is_candidate(start: Column) -> Column:
        return F.getbit("agreed", start - cell) == 1

    starts = F.explode(
        F.filter(F.sequence(cell, cell + _STARTS_PER_CELL - 1), is_candidate)
    )
    return (
        index.join(_broadcast_if_small(anchors), "term")
        .filter(max_start >= 0)
        .withColumn("cell", F.explode(cells))
        .groupBy(*DOCUMENT_KEY_COLUMNS, "cell", "window")
        .agg(
            reduce(_bitwise_and, map(build_anchor_mask, range(MAX_ANCHOR_TERMS))).alias(
                "agreed"
            )
        )
        .filter(F.col("agreed") != 0)
        .select(*DOCUMENT_KEY_COLUMNS, starts.alias("start"), "window")
    )


def _bit_mask(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1), place)


def _bitwise_and(bits: Column, others: Column) -> Column:
    return bits.bitwiseAND(others)


def _extract_contexts(length: int) -> Column:
    def extract_context(start: Column) -> Column:
        words = F.slice("all_words", start + 1, length)
        return F.struct(start.alias("start"), words.alias("context"))

    return F.transform("starts", extract_context)


def _count_gaps() -> Column:
    """Count the intervening words in a window match at the start of a context; null if no match."""
    words, context = F.col("words"), F.col("context")

    def update_state(state: Column, word: Column) -> Column:
        is_match = word == F.get(words, state.matched)
        matched = state.matched + F.zeroifnull(is_match.cast("int"))
        gaps = state.gaps + F.zeroifnull((~is_match).cast("int"))
        return F.struct(matched.alias("matched"), gaps.alias("gaps"))

    def finish(state: Column) -> Column:
        return F.when(state.matched == F.size(words), state.gaps)

    initial_state = F.struct(F.lit(0).alias("matched"), F.lit(0).alias("gaps"))
    return F.when(
        F.get(context, 0) == F.get(words, 0),
        F.aggregate(context, initial_state, update_state, finish),
    )


def _broadcast_if_small(terms: DataFrame) -> DataFrame:
    """Broadcast ``terms`` if its estimated size is within the limit; otherwise the join shuffles."""
    size = terms.agg(F.sum(F.octet_length("term") + _ROW_BYTES)).first()[0] or 0
    return F.broadcast(terms) if size <= BROADCAST_BYTES else terms
