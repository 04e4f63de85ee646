"""Exact and near-duplicate line removal across a corpus, keeping the first occurrence.

The edit-distance join follows Pass-Join (Li et al., 2011). A line is split into ``max_edits + 1``
segments, so a near-duplicate contains one of them unchanged at nearly the same offset. Segments are
indexed by segment number and line length class, and each line probes that index with the few
substrings that could match a segment.

Only hashes are shuffled to find exact duplicates and shared segments. Text is joined back only for
lines that share a segment. Skewed buckets are split further, and those that cannot be split are
verified in tiles. Pairs are never materialized, as one earlier match is enough to remove a line.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import batch_by_size, iter_rows
from tallyhouse.llm.edit_distance import is_within_edit_distance
from tallyhouse.llm.line_buckets import (
    LINE_KEY_COLUMNS,
    filter_shared_buckets,
    split_skewed_buckets,
)
from tallyhouse.llm.tables import (
    DOCUMENT_KEY_COLUMNS,
    ScratchTables,
    join_results,
    document_join_keys,
    digest,
    document_key,
    evaluate_once,
    store,
    with_tiles,
)

_LINE_KEY_SCHEMA = "doc long, version long, number long"
_HAS_CONTENT = r"\S"
_BIGRAM_BINS = 127
_UTF32_BYTES = 4


def deduplicate_lines(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    max_edits: int = 3,
    min_chars: int = 32,
) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus.

    Lines are split on line feeds and ordered by document id, then line number. Two lines are
    near-duplicates if both have at least ``min_chars`` characters and their edit distance is at most
    ``max_edits``. Lines are compared against the input, so a line is removed even if its earlier
    match is also removed. Blank lines are neither counted nor removed.

    Replaces the text column and adds ``n_lines`` (original line count), ``n_repeated`` (exact
    duplicates removed) and ``n_similar`` (near-duplicates removed). Null and empty texts are left
    unchanged, with counts of 0.
    """
    if not 0 <= max_edits < min_chars:
        raise ValueError("max_edits must be at least 0 and less than min_chars")
    texts = documents.select(*document_key(key, text), F.col(text).alias("text"))
    lines = texts.select(
        *DOCUMENT_KEY_COLUMNS,
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    lines = lines.filter(F.col("line").rlike(_HAS_CONTENT)).select("*", *digest("line"))

    with ScratchTables(documents.sparkSession) as scratch:
        first_occurrences = scratch.store(
            _find_first_occurrences(lines, max_edits, min_chars)
        )
        candidates = scratch.store(_find_candidate_lines(first_occurrences))
        entries = split_skewed_buckets(
            _with_line_text(candidates, texts), max_edits, scratch
        )
        near_duplicates = scratch.store(_verify(entries, max_edits))
        line_key = F.struct(*LINE_KEY_COLUMNS)
        duplicate_hashes = first_occurrences.filter("copies > 1").select(
            "high", "low", line_key.alias("first")
        )
        exact_duplicates = lines.join(duplicate_hashes, ["high", "low"]).filter(
            line_key != F.col("first")
        )
        removals = store(
            exact_duplicates.select(
                *DOCUMENT_KEY_COLUMNS, F.col("number").alias("repeated")
            )
            .unionByName(
                near_duplicates.withColumnRenamed("number", "similar"),
                allowMissingColumns=True,
            )
            .groupBy(*DOCUMENT_KEY_COLUMNS)
            .agg(*[F.collect_set(kind).alias(kind) for kind in ("repeated", "similar")])
        )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        text_lines = F.split(text, "\n")
        removed_numbers = F.concat(removal.repeated, removal.similar)
        arrays_to_count = {
            "n_lines": F.filter(text_lines, lambda line: line.rlike(_HAS_CONTENT)),
            "n_repeated": removal.repeated,
            "n_similar": removal.similar,
        }
        cleaned_text = F.when(removal.isNull(), F.col(text)).otherwise(
            evaluate_once(text_lines, partial(_remove_lines, removed_numbers))
        )
        counts = {
            name: F.zeroifnull(F.array_size(array)).cast("long")
            for name, array in arrays_to_count.items()
        }
        return {text: cleaned_text} | counts

    return join_results(
        documents, removals, document_join_keys(key, text), build_output_columns
    )


def _remove_lines(numbers: Column, lines: Column) -> Column:
    retained_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), numbers.cast("array<int>")
    )
    return F.array_join(
        F.transform(retained_numbers, lambda number: lines[number]), "\n"
    )


def _find_first_occurrences(
    lines: DataFrame, max_edits: int, min_chars: int
) -> DataFrame:
    """Return each distinct line's first key, ``length``, ``copies``, and segment and probe hashes."""
    length = F.col("length")
    width = F.col("width")
    min_width = F.col("narrower")
    # Use fixed-width UTF-32: in UTF-8, every substring would scan from the start of the line.
    utf32_lines = lines.withColumn("utf32", F.encode("line", "UTF-32"))
    lines_with_widths = utf32_lines.withColumn(
        "length", (F.length("utf32") / _UTF32_BYTES).cast("int")
    ).withColumns(
        {
            "width": _segment_width(length, max_edits),
            "narrower": _segment_width(
                F.greatest(length - max_edits, F.lit(min_chars)), max_edits
            ),
        }
    )
    # Some unchanged segment has no more edits than segments on either side, which bounds its shift.
    max_shifts = [min(segment, max_edits - segment) for segment in range(max_edits + 1)]
    positions = [
        (segment, shift)
        for segment, limit in enumerate(max_shifts)
        for shift in range(-limit, limit + 1)
    ]
    hash_substrings = partial(_substring_keys, max_edits)
    segments = hash_substrings(
        width, [position for position in positions if not position[1]]
    )
    shifted_probes = hash_substrings(
        width, [position for position in positions if position[1]]
    )
    shorter_line_probes = F.when(
        min_width < width, hash_substrings(min_width, positions)
    ).otherwise(F.array())
    occurrence = F.struct(
        *LINE_KEY_COLUMNS,
        length,
        F.when(length >= min_chars, segments).alias("segments"),
        F.when(
            length >= min_chars, F.concat(shifted_probes, shorter_line_probes)
        ).alias("probes"),
    )
    return (
        lines_with_widths.select("high", "low", occurrence.alias("first"))
        .groupBy("high", "low")
        .agg(F.min("first").alias("first"), F.count("*").alias("copies"))
        .select("high", "low", "copies", "first.*")
    )


def _segment_width(length: Column, max_edits: int) -> Column:
    """Return the segment width, truncated to four significant bits so close lengths tend to match."""
    full_width = F.floor(length / (max_edits + 1))
    step = F.pow(2, F.greatest(F.length(F.bin(full_width)) - 4, F.lit(0))).cast("long")
    return (full_width - full_width % step).cast("int")


def _substring_keys(
    max_edits: int, width: Column, places: list[tuple[int, int]]
) -> Column:
    """Hash the substring at each (segment, shift). Later segments are anchored to the line's end."""

    def hash_substring(segment: int, shift: int) -> Column:
        start_from_end = F.col("length") - width * (max_edits + 1 - segment)
        start = width * segment if 2 * segment <= max_edits else start_from_end
        substring = F.substring(
            "utf32", (start + shift) * _UTF32_BYTES + 1, width * _UTF32_BYTES
        )
        return F.xxhash64(width, F.lit(segment), substring)

    return F.array(*[hash_substring(*position) for position in places]).cast(
        "array<long>"
    )


def _find_candidate_lines(first_occurrences: DataFrame) -> DataFrame:
    """Collect each document's ``entries`` in buckets with a segment and at least one other entry."""
    bucket_keys = F.posexplode(F.concat("segments", "probes")).alias("slot", "bucket")
    entries = first_occurrences.select(
        *LINE_KEY_COLUMNS, "length", F.size("segments").alias("own"), bucket_keys
    ).select(
        *LINE_KEY_COLUMNS,
        "length",
        "bucket",
        (F.col("slot") < F.col("own")).alias("is_segment"),
    )
    entry = F.struct("number", "bucket", "is_segment", "blocks")
    return (
        filter_shared_buckets(entries)
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(F.collect_list(entry).alias("entries"))
    )


def _with_line_text(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Explode candidates to one row per entry and add the text of its ``line``."""

    def with_line(entry: Column) -> Column:
        return entry.withField("line", F.make_valid_utf8(F.col("lines")[entry.number]))

    return (
        texts.join(candidates, DOCUMENT_KEY_COLUMNS)
        .select(*DOCUMENT_KEY_COLUMNS, "entries", F.split("text", "\n").alias("lines"))
        .select(*DOCUMENT_KEY_COLUMNS, F.inline(F.transform("entries", with_line)))
        .distinct()
    )


def _verify(entries: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of lines that are near-duplicates of an earlier line in a shared bucket."""
    return (
        with_tiles(entries)
        .select("bucket", "tile", *LINE_KEY_COLUMNS, "is_segment", "line")
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", *LINE_KEY_COLUMNS)
        .mapInArrow(partial(_verify_tiles, max_edits), _LINE_KEY_SCHEMA)
    )


def _verify_tiles(
    max_edits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tiles = (list(tile) for _, tile in groupby(iter_rows(batches), itemgetter(0, 1)))
    duplicate_keys = (
        line_key
        for tile in tiles
        for line_key in _find_near_duplicate_lines(tile, max_edits)
    )
    for line_keys in batch_by_size(duplicate_keys, len, 1 << 16):
        yield pa.record_batch(
            [pa.array(column, pa.int64()) for column in zip(*line_keys)],
            LINE_KEY_COLUMNS,
        )


def _find_near_duplicate_lines(tile: list[tuple], max_edits: int) -> Iterator[tuple]:
    """Yield the key of each line that is a near-duplicate of an earlier line in the tile.

    Candidates are prefiltered by length and bigram counts, as an edit changes at most four bigrams.
    """
    line_keys = [row[2:5] for row in tile]
    lines = [row[6] for row in tile]
    is_segment = np.array([row[5] for row in tile])
    lengths = np.array([*map(len, lines)])
    bigrams = np.array([*map(_bigram_counts, lines)])
    for current in range(1, len(tile)):
        has_similar_length = np.abs(lengths[:current] - lengths[current]) <= max_edits
        candidates = np.flatnonzero(
            has_similar_length & (is_segment[:current] | is_segment[current])
        )
        bigram_distances = np.abs(bigrams[candidates] - bigrams[current]).sum(axis=1)
        if any(
            line_keys[other] != line_keys[current]
            and is_within_edit_distance(lines[other], lines[current], max_edits)
            for other in candidates[bigram_distances <= 4 * max_edits].tolist()
        ):
            yield line_keys[current]


def _bigram_counts(line: str) -> np.ndarray:
    code_points = np.frombuffer(line.encode("utf-32-le"), np.int32)
    bins = (code_points[:-1] * 31 + code_points[1:]) % _BIGRAM_BINS
    return np.bincount(bins, minlength=_BIGRAM_BINS).astype(np.int32)
