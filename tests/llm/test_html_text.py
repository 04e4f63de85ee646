"""Test main-text extraction on the sample pages and on layouts not seen in training."""

import html
import re

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decision_tree import Split, fit_tree
from tallyhouse.llm.html_blocks import extract_text_blocks
from tallyhouse.llm.html_text import (
    extract_main_text,
    load_labelled_pages,
    train_block_classifier,
)
from tests.helpers import assert_rows_equal, evaluate, make_df
from tests.llm.samples import (
    random_text,
    collect_row_counts,
    read_rows,
    with_conflicting_columns,
)

ONE = random_text(1, 40)
TWO = random_text(2, 25)
OTHER = random_text(3, 45)
MENU = "".join(
    f'<li><a href="/{name}">{name}</a></li>' for name in ("Start", "World", "Help")
)
STORY = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
LAYOUTS = [
    f"<header><p>{OTHER}</header><nav>{MENU}</nav><article>{STORY}</article><footer>{OTHER}",
    f"<main><article>{STORY}<div class='ad-slot'>{OTHER}</div></article><div>{OTHER}</div></main>",
    f"<article>{STORY}</article><div id=commentList><article><p>{OTHER}</p></article></div>",
    f"<body class='menu-open'><div class='has-sidebar'><div class='entry-content'>{STORY}</div>"
    f"<div class=sidebar>{OTHER}</div><form><label>{OTHER}</label><button>Send</button></form>",
    f"<div id=sidebar-layout><article>{STORY}</article><div class=sidebar>{OTHER}</div></div>",
    f"<div class=main-header>{OTHER}</div><div id=post><header>{STORY[:14]}</header>{STORY[14:]}",
    f"<div class=a><p>{OTHER}</div><div class=b>{STORY}</div><div class=c><p>Me too<p>No</div>",
    f"<div id=content><ul>{MENU}</ul>{STORY}<ul>{MENU}</ul></div><div>{OTHER}</div>",
    f"<form><div role=navigation>{MENU}</div><div role=main>{STORY}</div><p>{OTHER}</form>",
    f"<div class=cookie-bar>{OTHER}</div><ul>{MENU}</ul><div>{STORY}</div><ul>{MENU}</ul><p>© Us",
    f"<table><tr><td>{MENU}<td>{STORY}<tr><td><a href=/>Imprint</a> | <a href=/>Terms</a></table>",
]


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(load_labelled_pages(spark))


def extract_main_texts(spark, classifier, pages):
    pages_df = make_df(spark, "page_id long, html string, text int", enumerate(pages))
    extracted_df = extract_main_text(with_conflicting_columns(pages_df), classifier)
    return [
        text for _, text in sorted(collect_row_counts(extracted_df, "page_id", "text"))
    ]


def test_extracts_main_text_from_sample_pages(spark, data_dir):
    expected = []
    for page in read_rows(data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.main_text(spark, data_dir), expected)


def test_extracts_main_text_from_unseen_layouts(spark, classifier):
    assert extract_main_texts(spark, classifier, LAYOUTS) == [
        f"Title\n{ONE}\nYes.\n{TWO}"
    ] * len(LAYOUTS)


def test_handles_edge_cases_and_malformed_html(spark, classifier):
    paragraphs = [random_text(seed, 50) for seed in range(8000)]
    cases = [
        (None, ""),
        ("", ""),
        ("", ""),
        (f"<nav>{MENU}</nav>", ""),
        ("<article>a &amp;lt; b&#233;\n\t&copy; 1 < 2 R&D", "a &lt; bé © 1 < 2 R&D"),
        (
            "<article>un<b>brok</b>en<br>on<br> <br>next</span></div>",
            "unbroken on\nnext",
        ),
        (
            "<article>a<script>b='</p>'</script><!--<p>c--><![x]><style>d</style>e<p hidden>f",
            "ae",
        ),
        (
            "<article><p>shown <span hidden>not </span>here<p>cut <a href='x",
            "shown here\ncut",
        ),
        (f"<nav><a href=x>open</nav><article>a<p>b&#{'9' * 5000};", "a\nb\ufffd"),
        ("<article>" + "<div>" * 50_000 + "deep" + "</p>" * 50_000, "deep"),
        ("<article><p>" + "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    assert extract_main_texts(spark, classifier, [page for page, _ in cases]) == [
        text for _, text in cases
    ]
    assert extract_main_texts(spark, classifier, []) == []


def test_blocks_report_word_count_and_link_density(spark):
    page = "<h2>Top</h2><p>two <a href=x>of four</a> words<aside><a name=y>Aside</a></aside>"
    (blocks,) = evaluate(spark, "html string", [page], extract_text_blocks("html"))
    assert [tuple(block)[:5] for block in blocks] == [
        ("Top", 1, 0, 1, 0),
        ("two of four words", 4, 0.5, 0, 0),
        ("Aside", 1, 0, 0, 1),
    ]


def test_classifier_learns_previous_block_rule_from_custom_labels(spark):
    page = "<p>a<p><a href=x>a</a><p>¶a<p>a<p>a<p><a href=x>a</a><p>¶a<p>a"
    tree = train_block_classifier(make_df(spark, "html string", [(page,), (None,)]))
    assert tree == Split("previous_link_density", 0.5, False, True)
    assert train_block_classifier(make_df(spark, "html string", [])) is True


def test_decision_tree_learns_xor():
    features = {"a": np.array([0, 0, 1, 1]), "b": np.array([0, 2, 0, 2])}
    tree = fit_tree(features, np.array([False, True, True, False]), max_depth=2)
    assert tree == Split(
        "a", 0.5, Split("b", 1, False, True), Split("b", 1, True, False)
    )
