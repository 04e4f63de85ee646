"""Queries that run each operator with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import html_text, language, warc
from tallyhouse.llm.decontamination import score_contamination
from tallyhouse.llm.embeddings import near_duplicate_vectors
from tallyhouse.llm.lines import deduplicate_lines
from tallyhouse.llm.pieces import encode
from tallyhouse.llm.simhash import near_duplicate_groups
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.llm.tables import read_table, store
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabulary import load_vocabulary
from tallyhouse.session import get_work_folder


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries learned from the 80% training split."""
    documents = read_table(spark, data_dir, "documents")
    is_held_out = language.is_held_out()
    model = language.train_language_model(documents.filter(~is_held_out))
    predictions = language.identify_language(documents, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pre-tokens and tokens in each document."""
    counts = count_tokens(read_table(spark, data_dir, "documents"), load_vocabulary())
    return counts.select("doc_id", "n_pretokens", "n_tokens")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarise the matching items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return score_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, normalise duplicates to revisit records, and read them back."""
    work_dir = get_work_folder(spark)
    archive_index = warc.write_archives(
        read_table(spark, data_dir, "pages"), f"{work_dir}/whole"
    )
    warc.normalise_archives(
        archive_index, f"{work_dir}/seekable", warc.find_revisits(archive_index)
    )
    records = warc.read_archives(warc.read_index(spark, f"{work_dir}/seekable"))
    payload_size = F.length("payload").cast("long")
    records = store(
        records.withColumn("payload_bytes", payload_size).drop("payload", "url")
    )

    join_condition = F.coalesce("record.refers_to", "record.record_id") == F.col(
        "response.record_id"
    )
    return (
        records.alias("record")
        .join(records.alias("response"), join_condition, "left")
        .select(
            "record.page_id",
            "response.payload_bytes",
            "response.payload_digest",
            "record.record_type",
            F.when(F.isnotnull("record.refers_to"), F.col("response.page_id")).alias(
                "refers_to"
            ),
        )
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that are exact or near duplicates of an earlier corpus line."""
    deduplicated = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select("doc_id", "text", "n_lines", "n_repeated", "n_similar")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    groups = near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return groups.select("vec_id", "n_links", "component_id", "kept")


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a segmentation of each document and report whether it decodes to the original text."""
    encoded = encode(read_table(spark, data_dir, "documents"), load_vocabulary())
    return encoded.select("doc_id", "piece_ids", "n_pieces", "lossless")


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of what remains."""
    return remove_repeated_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    classifier = html_text.train_block_classifier(html_text.load_labelled_pages(spark))
    pages = html_text.extract_main_text(
        read_table(spark, data_dir, "pages"), classifier
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )
