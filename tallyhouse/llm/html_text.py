"""Extract the main text of web pages using shallow text features (Kohlschütter et al., 2010).

Each page is split into text blocks. A decision tree classifies each block by its word count and
link density, those of the adjacent blocks, and the tags and attributes of the enclosing markup.
The tree is trained on a small table of labelled pages and evaluated as a Spark expression.
"""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.decision_tree import Tree, fit_tree, predict_tree
from tallyhouse.llm.html_blocks import BLOCK_FEATURES, extract_text_blocks
from tallyhouse.llm.tables import evaluate_once

# Prefix that marks each block of main text in a labelled page.
CONTENT_MARK = "¶"

_LABELLED_PAGES = Path(__file__).with_name("labelled_pages.html")


def load_labelled_pages(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of synthetic pages in common layouts as an ``html`` column."""
    pages = re.split(
        r"<!-- page: .*? -->", _LABELLED_PAGES.read_text(encoding="utf-8")
    )[1:]
    return spark.createDataFrame(pa.table({"html": pages})).coalesce(1)


def train_block_classifier(
    pages: DataFrame, html: str = "html", max_blocks: int = 100_000, max_depth: int = 8
) -> Tree:
    """Train a main-text classifier on pages whose content blocks start with ``CONTENT_MARK``.

    Up to ``max_blocks`` blocks are sampled by hash. If there are none, the tree keeps every block.
    """

    def build_examples(blocks: Column) -> Column:
        def build_example(block: Column, index: Column) -> Column:
            features = [
                value.alias(name)
                for name, value in _build_features(blocks, index).items()
            ]
            label = block.text.startswith(CONTENT_MARK).alias("label")
            return F.struct(
                F.xxhash64(block.text, index).alias("draw"), label, *features
            )

        return F.transform(blocks, build_example)

    examples = pages.select(
        F.inline(evaluate_once(extract_text_blocks(html), build_examples))
    )
    sample = (
        examples.orderBy(*examples.columns).limit(max_blocks).drop("draw").toArrow()
    )
    columns = {name: sample[name].to_numpy() for name in sample.column_names}
    labels = columns.pop("label")
    # Pages with and without semantic markup need different rules, so split on the markup first.
    return fit_tree(columns, labels, max_depth, leading=("in_frame", "in_article"))


def extract_main_text(
    pages: DataFrame, classifier: Tree, html: str = "html", text: str = "text"
) -> DataFrame:
    """Add the main text extracted from each full page, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. One ``<br>`` becomes a space and two end a block. Null or empty HTML and pages
    without main text return an empty string. Malformed markup is parsed on a best-effort basis.
    """

    def join_content_blocks(blocks: Column) -> Column:
        content = F.filter(
            blocks,
            lambda _, index: predict_tree(classifier, _build_features(blocks, index)),
        )
        return F.array_join(content.text, "\n")

    return pages.withColumn(
        text, evaluate_once(extract_text_blocks(html), join_content_blocks)
    )


def _build_features(blocks: Column, index: Column) -> dict[str, Column]:
    """Return the features of a block and its neighbours, using 0 for a missing neighbour."""
    return {name: F.get(blocks, index)[name] for name in BLOCK_FEATURES} | {
        f"{prefix}_{name}": F.coalesce(F.get(blocks, index + offset)[name], F.lit(0.0))
        for prefix, offset in (("previous", -1), ("next", 1))
        for name in ("words", "link_density")
    }
