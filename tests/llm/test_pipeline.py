"""Per-stage and end-to-end tests for the corpus pipeline, using sample and synthetic documents."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyhouse.llm.pieces import decode
from tallyhouse.llm.tables import ScratchTables, store
from tests.helpers import make_df
from tests.llm.samples import collect_row_counts, read_rows, with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
RESULT_COLUMNS = ["rejected", "score", "n_lines", "contaminated"]


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


def make_documents_df(spark, rows):
    df = with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    return df.withColumns({name: F.lit("own") for name in RESULT_COLUMNS})


def test_each_stage_drops_expected_documents(spark, small_dir):
    sample_rows = read_rows(small_dir, "documents")
    english_words = " ".join(
        row["text"] for row in sample_rows if row["lang"] == "en"
    ).split()
    clean_text, base_text, filler_text = (
        " ".join(english_words[start::7][:3000]) for start in range(3)
    )
    benchmark_passage = " ".join(read_rows(small_dir, "benchmark")[0]["text"].split())
    synthetic_docs = {
        1001: clean_text,
        1002: "12345 67890",
        1003: clean_text,
        1004: base_text,
        1005: f"{base_text} and then",
        1006: f"{filler_text[:300]} {benchmark_passage}",
    }
    rows = [
        *(tuple(row.values()) for row in sample_rows),
        *((*item, None) for item in synthetic_docs.items()),
    ]
    documents_df = make_documents_df(spark, rows)
    dropped_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df = documents_df
        documents_df = store(stage(spark, documents_df, small_dir))
        assert documents_df.dtypes == input_df.dtypes
        dropped_ids = (
            collect_row_counts(input_df, "doc_id").keys()
            - collect_row_counts(documents_df, "doc_id").keys()
        )
        dropped_by_stage.append(
            [doc_id for (doc_id,) in dropped_ids if doc_id in synthetic_docs]
        )
    assert dropped_by_stage == [[1002], [1003], [1005], [1006]]
    assert collect_row_counts(documents_df, *RESULT_COLUMNS).keys() == {
        ("own",) * len(RESULT_COLUMNS)
    }


def test_full_pipeline_retains_and_encodes_most_documents(spark, small_dir, vocabulary):
    encoded_df = corpus_pipeline.run(spark, small_dir)
    rows = decode(encoded_df, vocabulary, text="decoded").drop("piece_ids").collect()
    assert 0.7 < len(rows) / len(read_rows(small_dir, "documents")) < 1
    assert all(row.decoded == row.text and row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [3, 3, None]),
        ("line_dedup", [1, 2, 3, 3]),
        ("simhash_near_dedup", [1, 3]),
        ("decontamination", [1, 2, 3, 3, None]),
        ("sentencepiece", [1, 2, 3, 3, None]),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, small_dir, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    text = "a few plain words that recur"
    rows = [(1, None), (2, "", "en"), (3, text, "en"), (3, text, "en"), (None, text)]
    actual = collect_row_counts(
        stage(spark, make_documents_df(spark, rows), small_dir), "doc_id"
    )
    assert sorted((doc_id for (doc_id,) in actual.elements()), key=str) == kept
    assert stage(spark, make_documents_df(spark, []), small_dir).count() == 0


def test_context_exit_deletes_scratch_tables_and_keeps_stored_tables(spark):
    with ScratchTables(spark) as scratch:
        scratch_df = scratch.store(spark.range(3))
        scratch_file = Path(scratch_df.inputFiles()[0].removeprefix("file://"))
        stored_df = store(scratch_df)
        assert scratch_file.exists()
    assert not scratch_file.parent.exists()
    assert stored_df.count() == 3
