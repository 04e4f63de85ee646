import csv
import logging
import uuid

import pytest

from tallyhouse.cli import main
from tallyhouse.plans.catalog import named_queries
from tallyhouse.plans.summary.build import read_summary


def test_query_command_respects_as_of_date(hostile_dir, capsys):
    assert (
        main(["query", "brand_demand_forecast", hostile_dir, "--as-of", "2025-01-15"])
        == 0
    )
    assert "|december_units|january_units|" in capsys.readouterr().out
    for as_of, expect_restatement in [("2024-07-01", True), ("2026-01-01", False)]:
        assert (
            main(["query", "late_row_restatement", hostile_dir, "--as-of", as_of]) == 0
        )
        assert ("changed" in capsys.readouterr().out) == expect_restatement


def test_queries_command_lists_all_queries_with_descriptions(capsys):
    assert main(["queries"]) == 0
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == named_queries().keys()
