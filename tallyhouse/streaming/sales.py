"""Weekly totals and selling spells from a stream of sales lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.money import cents_sum, coalesce_zero
from tallyhouse.operators.sums import sum_by_key
from tallyhouse.plans.summary.lines import SALES_LINE_COLUMNS, valid_sales
from tallyhouse.session import materialize
from tallyhouse.sources.upsert import (
    DEFAULT_BUCKETS,
    upsert_merge_on_read,
    append_batch,
    hash_buckets,
    distinct_keys_with_broadcast_hint,
    upsert,
)
from tallyhouse.sources.warehouse import Transaction, Warehouse
from tallyhouse.streaming.feeds import start_feed

WEEKLY_TABLE = "weekly_vendor_sales"
SPELLS_TABLE = "selling_spells"

_WEEK_KEYS = ["vendornumber", "week_start"]
_MONTH_PARTITION_EXPR = "year(week_start) * 100 + month(week_start)"
_SPELL_KEYS = ["brand", "first_sale", "last_sale"]
_CURRENT_SPELLS_SQL = """
SELECT brand, first_sale, last_sale, sum(line_count) AS line_count, sum(units) AS units
FROM {{{changes}}}
GROUP BY ALL
HAVING sum(line_count) > 0
"""


def maintain_weekly_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    table: str = WEEKLY_TABLE,
    late_after_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain weekly sales totals per vendor, and append late lines to ``<table>_late``.

    A line is late if it arrived more than ``late_after_days`` after its sale date. Lateness comes
    from the line itself rather than a watermark, so the result is independent of processing order.
    Totals are partitioned by month, and a batch rewrites only the partitions it has sales for.
    """
    delay_days = F.datediff(F.col("arrived").cast("date"), "salesdate")
    is_late = coalesce_zero(delay_days) > late_after_days

    # Parse the raw text inside the batch, so each of the two outputs parses only what it needs.
    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        weekly_df = _weekly_totals(valid_sales(batch_df, "salesdate"), is_late)
        upsert(
            transaction,
            table,
            weekly_df,
            _MONTH_PARTITION_EXPR,
            lambda combined_df: sum_by_key(combined_df, _WEEK_KEYS),
        )
        late_df = (
            valid_sales(batch_df).filter(is_late).select(*SALES_LINE_COLUMNS, "arrived")
        )
        append_batch(transaction, f"{table}_late", late_df)

    return start_feed(warehouse, table, sales, merge_batch, every)


def maintain_selling_spells(
    warehouse: Warehouse,
    sales: DataFrame,
    table: str = SPELLS_TABLE,
    max_gap_days: int = 30,
    buckets: int = DEFAULT_BUCKETS,
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize each brand's sales into spells: runs of dates at most ``max_gap_days`` apart.

    A late line can extend a spell or merge two. Only spells are stored, not their individual dates.
    Each batch looks up the spells within ``max_gap_days`` of its date range per brand. It appends
    the merged spells to ``<table>_changes`` and retracts the previous ones with negative counts.
    The output table is a view of the net result.
    """
    positive_sales_df = valid_sales(sales, "salesdate", "salesquantity").filter(
        F.col("salesquantity") > 0
    )
    stream = positive_sales_df.select("brand", "salesdate", "salesquantity")
    changes = f"{table}_changes"
    within_max_gap = F.expr(
        f"brand = sold_brand AND datediff(earliest, last_sale) <= {max_gap_days:d}"
        f" AND datediff(first_sale, latest) <= {max_gap_days:d}"
    )

    def merge_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        daily_sales = batch_df.groupBy(
            "brand", *[F.col("salesdate").alias(name) for name in _SPELL_KEYS[1:]]
        )
        daily_sales = materialize(
            daily_sales.agg(
                F.count("*").alias("line_count"), F.sum("salesquantity").alias("units")
            )
        )
        existing_df = daily_sales.limit(0)
        if changes in transaction:
            date_ranges_df = daily_sales.groupBy("brand").agg(
                F.min("first_sale"), F.max("last_sale")
            )
            date_ranges_df = distinct_keys_with_broadcast_hint(
                date_ranges_df.toDF("sold_brand", "earliest", "latest")
            )
            existing_df = _net_spell_changes(
                transaction.read(changes).join(date_ranges_df, within_max_gap, "semi")
            )
        retractions_df = existing_df.withColumns(
            {name: -F.col(name) for name in ("line_count", "units")}
        )
        deltas_df = merge_spells(existing_df.union(daily_sales), max_gap_days).union(
            retractions_df
        )
        upsert_merge_on_read(
            transaction,
            changes,
            deltas_df,
            hash_buckets(buckets, "brand"),
            _net_spell_changes,
        )
        transaction.define(table, _CURRENT_SPELLS_SQL.format(changes=changes))

    return start_feed(warehouse, table, stream, merge_batch, every)


def merge_spells(spells_df: DataFrame, max_gap_days: int) -> DataFrame:
    """Merge each brand's overlapping or nearby spells. A brand has at most a few rows per day."""
    brand_window = Window.partitionBy("brand").orderBy("first_sale", "last_sale")
    previous_max_end = F.max("last_sale").over(
        brand_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells_df.withColumn(
            "after_gap", F.datediff("first_sale", previous_max_end) > max_gap_days
        )
        .withColumn("spell", F.count_if("after_gap").over(brand_window))
        .groupBy("brand", "spell")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("line_count").alias("line_count"),
            F.sum("units").alias("units"),
        )
        .drop("spell")
    )


def _net_spell_changes(changes: DataFrame) -> DataFrame:
    return sum_by_key(changes, _SPELL_KEYS).filter("line_count != 0")


def _weekly_totals(sales_df: DataFrame, is_late: Column) -> DataFrame:
    def if_on_time(name: str) -> Column:
        return F.when(~is_late, F.col(name))

    week_start = F.date_sub("salesdate", F.weekday("salesdate"))
    return sales_df.groupBy("vendornumber", week_start.alias("week_start")).agg(
        F.count_if(~is_late).alias("line_count"),
        coalesce_zero(F.sum(if_on_time("salesquantity"))).alias("units"),
        cents_sum(if_on_time("salesdollars_cents")).alias("revenue"),
        F.count_if(is_late).alias("late_lines"),
        cents_sum(F.when(is_late, F.col("salesdollars_cents"))).alias("late_revenue"),
    )
