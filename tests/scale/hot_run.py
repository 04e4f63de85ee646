"""Simulate cluster execution on tables too large to broadcast, and collect plans and metrics.

Queries run in a dedicated Spark session with event logging enabled and size thresholds scaled
down to fit the synthetic tables. The data is skewed: one product, one vendor and one brand each
account for a third of all rows.
"""

from __future__ import annotations

import json
import random
import shutil
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from datetime import date, timedelta
from pathlib import Path
from tallyhouse.session import CHECKPOINT_SETTING

ROW_COUNT = 18_000
NAIVE_QUERY_NAME = "naive_grouping"

_LARGE_SCALE_SPARK_CONF = {
    "spark.driver.memory": "2g",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
}


@dataclass
class QueryMetrics:
    """A query's final physical plans and per-task shuffle read record counts for each stage."""

    plans: dict[int, dict] = field(default_factory=dict)
    stages: dict[int, list[int]] = field(default_factory=dict)

    def steps(self) -> Iterator[dict]:
        """Yield each executed plan node, skipping children of reused nodes as they do not rerun."""
        stack = list(self.plans.values())
        while stack:
            yield (node := stack.pop())
            stack += [] if node["nodeName"].startswith("Reused") else node["children"]


def build_event_log_conf(log_dir: Path) -> dict[str, str]:
    """Return Spark config that writes the event log and checkpoint files under ``log_dir``."""
    return {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(log_dir),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.maxMetadataStringLength": "1000",
        CHECKPOINT_SETTING: str(log_dir / "shared"),
    }


def _generate_skewed_rows() -> list[list[tuple]]:
    """Generate hot-key rows with varied non-key values, so pre-aggregation cannot collapse them."""
    rng = random.Random(0)
    purchases = []
    sales = []
    invoices = []
    for row_id in range(10, 10 + ROW_COUNT):
        vendor, brand = map(str, [(1, 1), (2, row_id), (row_id, 3)][row_id % 3])
        name = ["Hot product", "Hot vendor", "Shared name"][row_id % 3]
        day = str(date(2024, 1, 1) + timedelta(rng.randrange(366)))
        cost = f"{row_id / 100:.2f}"
        units = str(row_id)
        dollars = str(rng.randrange(1, 900))
        purchases.append((vendor, name, brand, f"D{brand}", cost, units, dollars, day))
        sales.append(
            (
                vendor,
                brand,
                "1",
                str(rng.randrange(500, 9000)),
                "9.99",
                "0.10",
                "1",
                day,
            )
        )
        invoices.append((vendor, "1.50", f"F-{row_id}", day))
    prices = [(str(brand), "9.99", "750") for brand in range(10 + ROW_COUNT)]
    return [purchases, prices, sales, invoices]


def parse_event_log(log_dir: Path) -> dict[str, QueryMetrics]:
    """Parse a stopped session's event log into metrics keyed by the ``query`` local property."""
    plans = {}
    shuffle_reads = defaultdict(list)
    jobs = []
    with next(log_dir.glob("local-*")).open(encoding="utf-8") as log_file:
        for event in map(json.loads, log_file):
            if "sparkPlanInfo" in event:
                plans[str(event["executionId"])] = event["sparkPlanInfo"]
            elif (
                event["Event"] == "SparkListenerJobStart"
                and "query" in event["Properties"]
            ):
                jobs.append(event)
            elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
                records_read = event["Task Metrics"]["Shuffle Read Metrics"][
                    "Total Records Read"
                ]
                shuffle_reads[event["Stage ID"]].append(records_read)

    metrics_by_query = defaultdict(QueryMetrics)
    for job in jobs:
        metrics = metrics_by_query[job["Properties"]["query"]]
        metrics.stages |= {
            stage: shuffle_reads[stage]
            for stage in job["Stage IDs"]
            if stage in shuffle_reads
        }
        # In a micro-batch, the stream is read by the root execution and written by nested ones.
        for key in ("spark.sql.execution.id", "spark.sql.execution.root.id"):
            if execution_id := job["Properties"].get(key):
                metrics.plans[int(execution_id)] = plans[execution_id]
    return dict(metrics_by_query)
