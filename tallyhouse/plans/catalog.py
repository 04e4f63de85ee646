"""Registry of named queries that can be run from the command line or a scheduler."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.audits import queries as audits
from tallyhouse.plans.ledgers import queries as ledgers
from tallyhouse.plans.models import queries as models
from tallyhouse.plans.profile import queries as profile
from tallyhouse.plans.reports import queries as reports
from tallyhouse.plans.summary import queries as summary

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Return every public function defined in the ``queries`` modules, keyed by name."""
    return {
        name: function
        for module in (summary, profile, reports, audits, ledgers, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
