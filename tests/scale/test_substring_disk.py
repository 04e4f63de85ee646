"""Test that peak disk usage during substring deduplication stays below 2.5x the corpus size."""

import os
import time
from concurrent.futures import ProcessPoolExecutor, ThreadPoolExecutor
from contextlib import suppress
from multiprocessing import get_context

from tallyhouse.llm import parcels, prefix_doubling, stretches
from tallyhouse.llm.substrings import remove_repeated_substrings
from tallyhouse.session import CHECKPOINT_SETTING, build_session
from tests.llm.samples import make_documents_df, random_text, collect_row_counts
from tests.llm.test_substrings import COLUMNS, expected_removals


def get_directory_size(folder):
    total_bytes = 0
    for dirpath, _, filenames in os.walk(folder):
        for filename in filenames:
            with suppress(FileNotFoundError):
                total_bytes += os.path.getsize(f"{dirpath}/{filename}")
    return total_bytes


def clean_and_watch_disk(folder, rows):
    # Lower the thresholds so a small corpus is redistributed in multiple passes, like a multi-GB one.
    parcels.FAN_OUT, parcels.MIN_PASS_BYTES = 4, 1 << 18
    prefix_doubling.SLAB_POSITIONS, stretches.TEXT_BYTES_PER_GROUP = 1 << 15, 1 << 18
    os.environ["SPARK_LOCAL_DIRS"] = f"{folder}/local"
    spark_conf = {
        CHECKPOINT_SETTING: f"{folder}/shared",
        "spark.sql.shuffle.partitions": "4",
    }
    spark = build_session("local[4]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    with ThreadPoolExecutor(1) as pool:
        future, peak_bytes = (
            pool.submit(remove_repeated_substrings, make_documents_df(spark, rows)),
            0,
        )
        while not future.done():
            peak_bytes = max(peak_bytes, get_directory_size(folder))
            time.sleep(0.02)
    row_counts = collect_row_counts(future.result(), *COLUMNS)
    spark.stop()
    return row_counts, peak_bytes


def test_peak_disk_usage_is_bounded_when_a_third_of_each_document_is_duplicated(
    tmp_path,
):
    rows = [
        (doc_id, random_text(doc_id, 200) + random_text(f"shared {doc_id % 800}", 100))
        for doc_id in range(1600)
    ]
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        actual, peak_bytes = pool.submit(clean_and_watch_disk, tmp_path, rows).result()
    assert actual == expected_removals(rows)
    assert 0 < peak_bytes / sum(len(text) for _, text in rows) < 2.5
