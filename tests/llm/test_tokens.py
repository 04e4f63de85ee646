"""Tests for token counts against a Viterbi reference and sampling against the unigram distribution."""

import math
import os
from collections import Counter

import pytest
import sentencepiece

from tallyhouse.llm import lattice, queries
from tallyhouse.llm.pieces import decode, encode
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.llm.vocabulary import DEFAULT_MODEL, Vocabulary
from tests.llm.samples import make_documents_df, random_text, collect_row_counts

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a",
    "  two  spaces   and a trailing one ",
    "tabs\tand\r\nline ends\n\n",
    "the mark ▁ itself, <s> and <0x41>",
    "naïve 日本語 \U0001f9a9 \U000e0041 \x00",
    "repeated row",
    "repeated row",
]
EDGE_CASE_ROWS = [
    (n if n < 8 else None, text) for n, text in enumerate(EDGE_CASE_TEXTS)
]
TOY_PIECES = {
    b" ": -1.0,
    b"a": -1.0,
    b"b": -2.0,
    b"ab": -3.0,
    b" a": -1.5,
    b"bab": -2.5,
}
TOY_VOCABULARY = Vocabulary(
    [*(bytes([n]) for n in range(256)), *TOY_PIECES],
    [0] * 256 + [*TOY_PIECES.values()],
    range(256),
)


def make_reference_token_counter(vocabulary):
    """Return a token counter that runs Viterbi over the full text, without pre-tokenization or a trie."""
    pieces = zip(
        vocabulary.surfaces.to_pylist(), vocabulary.log_probs, vocabulary.is_fallback
    )
    costs = {
        piece: round(-log_prob * 1e6)
        for piece, log_prob, is_fallback in pieces
        if not is_fallback
    }

    def count_reference_tokens(text):
        data = f" {text}".encode() if text else b""
        best = [(0, 0)]
        for end in range(1, len(data) + 1):
            candidates = [
                (start, costs.get(data[start:end]))
                for start in range(max(end - 24, 0), end)
            ]
            edges = [
                (end - 1, 10**10),
                *(edge for edge in candidates if edge[1] is not None),
            ]
            best.append(
                min(
                    (best[start][0] + cost, best[start][1] + 1) for start, cost in edges
                )
            )
        return best[-1][1]

    return count_reference_tokens


def segmentations(data):
    if not data:
        return [()]
    prefixes = [piece for piece in TOY_PIECES if data.startswith(piece)]
    return [
        (prefix, *rest)
        for prefix in prefixes
        for rest in segmentations(data[len(prefix) :])
    ]


def test_counts_match_reference_on_sample_documents(
    spark, data_dir, given_texts, vocabulary
):
    counts = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, data_dir).collect()
    }
    reference_counter = make_reference_token_counter(vocabulary)
    assert len(counts) == len(given_texts)
    assert all(
        counts[doc_id] == reference_counter(text) for doc_id, text in given_texts[::25]
    )


def test_counts_match_reference_on_edge_cases_with_multiple_tries(
    spark, vocabulary, monkeypatch
):
    monkeypatch.setattr(lattice, "PRETOKENS_PER_TRIE", 3)
    counts_df = count_tokens(make_documents_df(spark, EDGE_CASE_ROWS), vocabulary)
    reference_counter = make_reference_token_counter(vocabulary)
    assert collect_row_counts(counts_df, "text", "n_tokens") == Counter(
        (t, reference_counter(t)) for t in EDGE_CASE_TEXTS
    )


def test_tie_break_prefers_fewer_pieces(spark):
    counts_df = count_tokens(make_documents_df(spark, [(1, "?ab")]), TOY_VOCABULARY)
    assert collect_row_counts(counts_df, "n_pretokens", "n_tokens") == {(3, 3): 1}


def test_counts_long_text_without_truncation(spark, vocabulary):
    chunk = random_text(1, 500)
    counts_df = count_tokens(
        make_documents_df(spark, [(1, " ".join([chunk] * 1000))]), vocabulary
    )
    assert counts_df.select("n_tokens").first()[
        0
    ] == 1000 * make_reference_token_counter(vocabulary)(chunk)


def test_sentencepiece_decodes_sampled_pieces(spark, data_dir, given_texts):
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    processor = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = queries.sampled_pieces(spark, data_dir).toArrow().to_pylist()
    assert {row["doc_id"]: processor.decode(row["piece_ids"]) for row in rows} == dict(
        given_texts
    )
    assert all(
        row["lossless"] and row["n_pieces"] == len(row["piece_ids"]) for row in rows
    )


def test_round_trip_preserves_edge_case_and_long_texts(spark, vocabulary):
    rows = [
        *EDGE_CASE_ROWS,
        (20, random_text(2, 500_000)),
        (21, "a" * 1_000_000),
        (22, "ла" * 3_000),
    ]
    encoded_df = encode(make_documents_df(spark, rows), vocabulary).drop("text")
    actual = collect_row_counts(
        decode(encoded_df, vocabulary).drop("piece_ids"), "doc_id", "text", "lossless"
    )
    assert actual == Counter((*row, True) for row in rows)


def test_samples_follow_the_unigram_distribution(spark):
    num_samples, alpha = 20_000, 0.7
    documents_df = spark.range(num_samples).selectExpr("id AS doc_id", "'abab' AS text")
    sample_counts = (
        encode(documents_df, TOY_VOCABULARY, alpha=alpha)
        .groupBy("piece_ids")
        .count()
        .collect()
    )
    frequencies = {
        tuple(TOY_VOCABULARY.surfaces.take(ids).to_pylist()): count / num_samples
        for ids, count in sample_counts
    }
    weights = {
        s: math.exp(alpha * sum(map(TOY_PIECES.get, s)))
        for s in segmentations(b" abab")
    }
    expected = {
        pieces: weight / sum(weights.values()) for pieces, weight in weights.items()
    }
    assert frequencies == pytest.approx(expected, abs=0.012)


def test_sampling_depends_only_on_seed_key_and_text(spark, vocabulary, monkeypatch):
    text = random_text(3, 200)

    def sample_piece_ids(rows, seed=0):
        encoded_df = encode(make_documents_df(spark, rows), vocabulary, seed=seed)
        return dict(collect_row_counts(encoded_df, "doc_id", "piece_ids").keys())

    baseline_ids = sample_piece_ids([(7, text)])[7]
    assert sample_piece_ids([(7, text)], seed=1)[7] != baseline_ids
    monkeypatch.setattr(lattice, "PRETOKENS_PER_TRIE", 50)
    batched_ids = sample_piece_ids(
        [*((n, random_text(n, 30)) for n in range(7)), (7, text), (8, text)]
    )
    assert batched_ids[7] == baseline_ids != batched_ids[8]


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        count_tokens(empty_df, TOY_VOCABULARY).collect()
        == decode(encode(empty_df, TOY_VOCABULARY), TOY_VOCABULARY).collect()
        == []
    )


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ValueError, match="byte fallback"):
        Vocabulary([b"a"], [0.0], [])
