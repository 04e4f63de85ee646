"""Check purchases against the price list as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.joins import join_aggregates
from tallyhouse.plans.summary.lines import parse_prices, valid_purchases
from tallyhouse.session import materialize
from tallyhouse.sources.upsert import append_batch
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.feeds import start_feed

ALERTS_TABLE = "price_alerts"

_LINE_COLUMNS = ["vendornumber", "brand", "receivingdate", "purchaseprice", "dollars"]


def raise_price_alerts(
    warehouse: Warehouse,
    purchases: DataFrame,
    prices: DataFrame,
    table: str = ALERTS_TABLE,
    every: str | None = None,
) -> StreamingQuery:
    """Append an ``alert`` for every valid purchase line that cannot be sold at a profit.

    The alert is 'unlisted' if the brand is not in the static price list, 'no_price' if it has no
    parseable price, and 'no_margin' if the purchase price is at least its highest ``list_price``.
    """
    max_prices = materialize(
        parse_prices(prices)
        .groupBy("brand_text")
        .agg(F.max("actualprice").alias("list_price"), F.count("*").alias("list_rows"))
    )
    alert = (
        F.when(F.isnull("list_rows"), "unlisted")
        .when(F.isnull("list_price"), "no_price")
        .when(F.col("purchaseprice") >= F.col("list_price"), "no_margin")
    )

    def append_alerts(transaction: Transaction, batch_df: DataFrame) -> None:
        flagged_df = join_aggregates(batch_df, max_prices, "brand_text").withColumn(
            "alert", alert
        )
        alerts = flagged_df.dropna(subset=["alert"]).select(
            *_LINE_COLUMNS, "list_price", "alert"
        )
        append_batch(transaction, table, alerts)

    stream = valid_purchases(purchases).select(*_LINE_COLUMNS, "brand_text")
    return start_feed(warehouse, table, stream, append_alerts, every)
