"""Turn raw documents into training tokens: filter by language, deduplicate, decontaminate, encode.

    spark-submit corpus_pipeline.py DATA OUTPUT

DATA is a directory containing ``documents.parquet`` and ``benchmark.parquet``. Each stage consumes
the full output of the previous one. All stages except the last preserve their input columns.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, language, lines, pieces, simhash
from tallyhouse.llm.tables import ScratchTables, read_table, store
from tallyhouse.llm.vocabulary import load_vocabulary
from tallyhouse.session import build_session

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, including those with null text or no letters.

    The model is trained on the documents' own labels, so the result is empty if none are labelled.
    """
    predictions = language.identify_language(
        _alias_passthrough_columns(docs), language.train_language_model(docs)
    )
    return _restore_input_columns(docs, predictions.filter(~F.col("rejected")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate and near-duplicate lines, and drop documents that lose all their lines.

    ``n_chars`` is recomputed when the text changes. Null or blank texts have no lines and are kept.
    """
    n_removed = F.col("n_repeated") + F.col("n_similar")
    deduped = lines.deduplicate_lines(_alias_passthrough_columns(docs))
    deduped = deduped.filter((n_removed == 0) | (n_removed < F.col("n_lines")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        deduped = deduped.withColumn(
            "n_chars", F.when(n_removed > 0, length).otherwise(F.col("n_chars"))
        )
    return _restore_input_columns(docs, deduped)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of near-duplicates: the document with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Documents with null text are kept."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    scored = decontamination.score_contamination(
        _alias_passthrough_columns(docs), benchmark
    )
    return _restore_input_columns(docs, scored.filter(~F.col("contaminated")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's sampled ``piece_ids``, token count and round-trip decoding check."""
    return pieces.encode(docs, load_vocabulary())


STAGES: list[tuple[str, Stage]] = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to Parquet in shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    with ScratchTables(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return store(STAGES[-1][1](spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


def _alias_passthrough_columns(docs: DataFrame) -> DataFrame:
    """Rename passthrough columns so that operator output columns cannot overwrite them."""
    core_columns = ("doc_id", "text", "n_chars")
    return docs.toDF(
        *[
            name if name in core_columns else f"_{i}"
            for i, name in enumerate(docs.columns)
        ]
    )


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(result.columns[: len(docs.columns)]).toDF(*docs.columns)


if __name__ == "__main__":
    main()
