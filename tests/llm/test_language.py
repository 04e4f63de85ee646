"""Tests for language identification, covering held-out accuracy and edge cases."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import language, queries
from tallyhouse.llm.language import (
    LanguageModel,
    identify_language,
    train_language_model,
)
from tests.helpers import get_executed_plan
from tests.llm.samples import (
    make_documents_df,
    random_text,
    collect_row_counts,
    read_rows,
)

WORDS = {
    "aa": random_text("aa", 300).split(),
    "xx": random_text("xx", 300, "klmnopqrstuvwxyé").split(),
}


def generate_text(lang, seed, num_words):
    return " ".join(random.Random(seed).choices(WORDS[lang], k=num_words))


TRAINING_ROWS = [
    (n, generate_text(lang, n, 90), lang)
    for n, lang in enumerate(["aa", "xx", "xx"] * 9)
]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, None, "aa"),
        (50, "", "xx"),
        (51, "1234", "digits"),
        (52, "no label", None),
    ]
    return train_language_model(
        make_documents_df(spark, TRAINING_ROWS + edge_case_rows)
    )


def decisions(spark, model, texts):
    predictions_df = identify_language(
        make_documents_df(spark, enumerate(texts)), model
    )
    return [
        row[1:]
        for row in sorted(
            collect_row_counts(
                predictions_df, "doc_id", "lang_pred", "score", "rejected"
            )
        )
    ]


def test_held_out_accuracy_meets_threshold(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_rows(data_dir, "documents")}
    rows = queries.language_id(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.95 * len(
        held_out
    )
    assert sum(row.rejected for row in held_out) <= 0.05 * len(held_out)


def test_training_uses_only_labelled_text_and_orders_languages_by_frequency(model):
    assert list(model.dictionaries) == ["xx", "aa"]


def test_training_sample_is_bounded_and_ignores_duplicates_and_row_order(spark):
    baseline_model, duplicated_model = (
        train_language_model(
            make_documents_df(spark, rows), excerpts=3, excerpt_chars=20
        )
        for rows in (TRAINING_ROWS, TRAINING_ROWS[::-1] * 5)
    )
    assert baseline_model == duplicated_model
    assert len(baseline_model.dictionaries["aa"]) == 3 * 20 + 2


def test_texts_without_letters_are_undetermined(spark, model):
    assert (
        decisions(spark, model, [None, "", " \n", "12 + 3!"]) == [("und", 0, True)] * 4
    )


def test_tie_predicts_more_frequent_language_and_is_rejected(spark, model):
    assert decisions(spark, model, ["q", "q"]) == [("xx", 0, True)] * 2


def test_prediction_reflects_whole_text_and_is_case_insensitive(spark, model):
    long_text = generate_text("xx", "start", 2_000) + generate_text(
        "aa", "rest", 400_000
    )
    actual = decisions(
        spark, model, [long_text, generate_text("xx", "loud", 40).upper()]
    )
    assert [(lang, rejected) for lang, _, rejected in actual] == [
        ("aa", False),
        ("xx", False),
    ]


def test_single_language_is_scored_against_no_dictionary_baseline(spark, model):
    single_language_model = LanguageModel({"aa": model.dictionaries["aa"]})
    actual = decisions(
        spark, single_language_model, [TRAINING_ROWS[0][1], "καλημέρα κόσμε"]
    )
    assert [(lang, rejected) for lang, _, rejected in actual] == [
        ("aa", False),
        ("aa", True),
    ]


def test_training_and_prediction_handle_empty_input(spark, model):
    empty_df = make_documents_df(spark, [])
    assert decisions(spark, train_language_model(empty_df), ["abc"]) == [
        ("und", 0, True)
    ]
    assert identify_language(empty_df, model).count() == 0


def test_prediction_overwrites_existing_column_without_shuffle(spark, model):
    documents_df = spark.range(1).select(
        F.lit("abc cab").alias("text"), F.lit("old").alias("score")
    )
    predictions_df = identify_language(documents_df, model)
    assert dict(predictions_df.dtypes)["score"] == "double"
    assert "Exchange" not in get_executed_plan(predictions_df)


def test_training_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="more than 1 languages"):
        train_language_model(make_documents_df(spark, TRAINING_ROWS))
