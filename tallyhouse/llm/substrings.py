"""Exact, byte-level substring deduplication against earlier documents (Lee et al., 2022).

Ranking every suffix would shuffle many times the corpus size, so two lossless reductions run first:
identical texts are deduplicated, and ``stretches`` filters out spans that provably occur in only one
text. Prefix doubling then ranks the remaining suffixes, and the ranks identify the duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.prefix_doubling import MAX_WINDOW, find_repeated_spans
from tallyhouse.llm.stretches import find_candidate_spans
from tallyhouse.llm.tables import (
    ScratchTables,
    join_results,
    digest,
    document_key,
    evaluate_once,
    store,
    sum_column,
)

_SPANS_TYPE = "array<struct<start: long, end: long>>"


def remove_repeated_substrings(
    documents: DataFrame, key: str = "doc_id", text: str = "text", min_bytes: int = 50
) -> DataFrame:
    """Remove substrings of at least ``min_bytes`` that also occur in a document with a smaller id.

    Matching uses the original input and never crosses document boundaries. Adds ``n_bytes`` (UTF-8
    length), ``removed_spans`` (maximal ``[start, end)`` byte ranges), ``n_removed`` (their total
    length) and ``kept`` (the remaining bytes, as binary because a removal can split a character).

    Null text is treated as empty. Repeats within a document, or between documents with the same id,
    are retained. A document with a null id can have spans removed but never causes removals.
    """
    if not 8 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be between 8 and {MAX_WINDOW}")
    doc_id = document_key(key, text)[0]
    text_bytes = F.coalesce(text, F.lit("")).cast("binary")
    hashed = documents.select(doc_id, *digest(text), text_bytes.alias("bytes"))
    hashed = hashed.filter(F.length("bytes") >= min_bytes)

    with ScratchTables(documents.sparkSession) as scratch:
        text_index = scratch.store(
            hashed.groupBy("high", "low")
            .agg(F.min("doc").alias("doc"), F.max(F.length("bytes")).alias("size"))
            .withColumn("text_no", F.monotonically_increasing_id())
        )
        distinct_texts = _deduplicate_by_key(
            hashed.join(text_index, ["high", "low", "doc"]), "high", "low", "doc"
        )
        total_bytes = sum_column(text_index, "size")
        candidates = find_candidate_spans(
            distinct_texts, total_bytes, min_bytes, scratch
        )
        candidates = candidates.join(text_index, "text_no")
        segments = _deduplicate_by_key(
            hashed.join(candidates, ["high", "low", "doc"]), "high", "low", "doc"
        )
        segments = segments.select(
            "doc", "text_no", F.inline(F.transform("spans", _extract_span))
        )
        spans = find_repeated_spans(segments, total_bytes, min_bytes, scratch)
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end")))
        merged = spans.groupBy("text_no").agg(
            evaluate_once(sorted_spans, _merge_spans).alias("spans")
        )
        results = store(text_index.join(merged, "text_no", "left"))

    def build_columns(result: Column) -> dict[str, Column]:
        full_span = F.array(F.struct(F.lit(0), result.size)).cast(_SPANS_TYPE)
        removed = F.coalesce(
            F.when(result.doc < doc_id, full_span),
            result.spans,
            F.array().cast(_SPANS_TYPE),
        )
        sizes = F.transform(removed, lambda span: span.end - span.start)
        return {
            "n_bytes": F.length(text_bytes).cast("long"),
            "removed_spans": removed,
            "n_removed": F.aggregate(
                sizes, F.lit(0).cast("long"), lambda acc, n: acc + n
            ),
            "kept": evaluate_once(
                text_bytes, lambda content: _remove_spans(content, removed)
            ),
        }

    return join_results(
        documents, results, dict(zip(["high", "low"], digest(text))), build_columns
    )


def _deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one arbitrary row per key. Needs no extra shuffle after a join on the same key."""
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*keys))
    return df.withColumn("copy", row_num).filter("copy = 1").drop("copy")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return F.substring(data, (start + 1).cast("int"), (end - start).cast("int"))


def _extract_span(span: Column) -> Column:
    content = _slice_bytes(F.col("bytes"), span.start, span.end)
    return F.struct(span.start.alias("start"), content.alias("bytes"))


def _merge_spans(spans: Column) -> Column:
    """Merge adjacent or overlapping spans. Both starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return F.coalesce(left.end < right.start, F.lit(True))

    first_spans = F.filter(spans, lambda span, i: has_gap(F.get(spans, i - 1), span))
    last_spans = F.filter(spans, lambda span, i: has_gap(span, F.get(spans, i + 1)))
    return F.arrays_zip(first_spans.start, last_spans.end).cast(_SPANS_TYPE)


def _remove_spans(data: Column, spans: Column) -> Column:
    """Return ``data`` with the spans removed. The round trip through string preserves all bytes."""
    starts = F.concat(F.array(F.lit(0)), spans.end)
    ends = F.concat(spans.start, F.array(F.length(data)))
    parts = F.zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return F.array_join(parts, "").cast("binary")
