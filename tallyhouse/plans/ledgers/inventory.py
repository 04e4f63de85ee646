"""Inventory by product: running balances, valuation, ageing and ABC classification."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import UNITS, from_cents, coalesce_zero
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.operators.ordering import (
    pareto_curve,
    running_totals,
    is_preceding_share_below,
)
from tallyhouse.operators.sums import sum_by_key
from tallyhouse.plans.summary.lines import paid_orders, valid_purchases, valid_sales
from tallyhouse.plans.summary.totals import PRODUCT_KEYS, sales_totals


def running_balance(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute units received, units sold and running ``balance`` per brand and day with movement.

    The balance starts at 0. Lines are pre-aggregated by day, so even the highest-volume brand's
    window partition has only one row per day.
    """
    received_df = valid_purchases(purchases, "receivingdate", "quantity")
    sold_df = valid_sales(sales, "salesdate", "salesquantity")
    movements_df = (
        received_df.select("brand", "receivingdate", "quantity", F.lit(0))
        .union(sold_df.select("brand", "salesdate", F.lit(0), "salesquantity"))
        .toDF("brand", "stock_date", "units_received", "units_sold")
    )
    brand_window = Window.partitionBy("brand").orderBy("stock_date")
    cumulative_window = brand_window.rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("units_received") - F.col("units_sold")).over(
        cumulative_window
    )
    return sum_by_key(movements_df, ["brand", "stock_date"]).withColumn(
        "balance", balance
    )


def cost_of_goods_sold(purchases: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute COGS and closing stock at moving average cost per brand and month with movement.

    A month's receipts are added to stock before its sales are costed. Oversold units are carried
    forward as ``uncosted_units`` until the next receipt, and excess returns offset later sales.
    Each month depends on the previous rounded balance, so monthly totals are folded in order.
    """
    zero_cols = F.lit(0), F.lit(0)
    received_df = paid_orders(purchases).select(
        "brand", "receivingdate", "quantity", "dollars_cents"
    )
    sold_df = valid_sales(sales, "salesdate", "salesquantity").select(
        "brand",
        "salesdate",
        *zero_cols,
        "salesquantity",
        coalesce_zero("salesdollars_cents"),
    )
    columns = ["month_start", "units_received", "spend", "units_sold", "revenue"]
    movements_df = (
        received_df.select("*", *zero_cols)
        .union(sold_df)
        .toDF("brand", *columns)
        .dropna()
    )
    monthly_df = movements_df.withColumn("month_start", F.trunc("month_start", "month"))
    months = F.sort_array(F.collect_list(F.struct(*columns))).alias("months")
    opening_account = _build_account_struct(*[F.lit(0).cast("long")] * 4)
    accounts = F.aggregate(
        "months",
        F.array(opening_account),
        lambda acc, month: F.array_append(
            acc, _close_month(F.element_at(acc, -1), month)
        ),
    )
    return (
        sum_by_key(monthly_df, ["brand", "month_start"])
        .groupBy("brand")
        .agg(months)
        .withColumn("accounts", F.slice(accounts, 2, F.size("months")))
        .select("brand", F.inline(F.arrays_zip("months", "accounts")))
        .select(
            "brand",
            "months.month_start",
            "months.units_received",
            from_cents("months.spend").alias("spend"),
            "months.units_sold",
            from_cents("months.revenue").alias("revenue"),
            from_cents("accounts.cost").alias("cost_of_sales"),
            from_cents(F.col("months.revenue") - F.col("accounts.cost")).alias(
                "gross_profit"
            ),
            F.col("accounts.units").alias("closing_units"),
            from_cents("accounts.worth").alias("closing_value"),
            F.col("accounts.uncosted").alias("uncosted_units"),
        )
    )


def stock_ageing(purchases: DataFrame, sales: DataFrame, as_of: date) -> DataFrame:
    """Return the lots still in stock, assuming each product is sold first in, first out (FIFO).

    A lot is all units of a vendor's product received on the same day at the same cost.
    """
    sort_keys = ["receivingdate", "purchaseprice_cents"]
    units_received = F.col("units_received")
    lots_df = (
        valid_purchases(purchases, "receivingdate", "quantity")
        .filter(F.col("quantity") > 0)
        .groupBy(*PRODUCT_KEYS, *sort_keys)
        .agg(F.sum("quantity").alias("units_received"))
    )
    cumulative_df = running_totals(
        lots_df, sort_keys, {"received_so_far": units_received}, by=PRODUCT_KEYS
    )
    units_sold = F.greatest("totalsalesquantity", F.lit(0))
    units_left = F.col("units_left")
    return (
        join_aggregates(cumulative_df, sales_totals(sales), *PRODUCT_KEYS)
        .withColumn(
            "units_left", F.least(units_received, F.col("received_so_far") - units_sold)
        )
        .filter(units_left > 0)
        .select(
            *PRODUCT_KEYS,
            "receivingdate",
            from_cents("purchaseprice_cents").alias("purchaseprice"),
            units_received,
            units_left,
            from_cents(units_left * F.col("purchaseprice_cents")).alias("unsold_value"),
            F.datediff(F.lit(as_of), "receivingdate").alias("age_days"),
        )
    )


def abc_classes(
    sales: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign ABC classes to brands with positive revenue by the revenue share ranked above them."""
    revenue_df = (
        valid_sales(sales)
        .groupBy("brand")
        .agg(F.sum("salesdollars_cents").alias("revenue"))
    )
    abc_class = (
        F.when(is_preceding_share_below("revenue", a_percent), "A")
        .when(is_preceding_share_below("revenue", b_percent), "B")
        .otherwise("C")
    )
    return pareto_curve(revenue_df, "revenue", "brand").select(
        "place",
        "brand",
        from_cents("revenue").alias("revenue"),
        from_cents("cumulative").alias("cumulative_revenue"),
        abc_class.alias("abc_class"),
    )


def _build_account_struct(
    cost: Column, units: Column, stock_value: Column, uncosted: Column
) -> Column:
    fields = {"cost": cost, "units": units, "worth": stock_value, "uncosted": uncosted}
    return F.struct(*[field.alias(name) for name, field in fields.items()])


def _close_month(opening: Column, month: Column) -> Column:
    """Return the closing account, with cost prorated from the stock value to the nearest cent."""
    available_units = opening.units + month.units_received
    stock_value = opening.worth + month.spend
    units_to_cost = opening.uncosted + month.units_sold
    issued_units = F.least(F.greatest(units_to_cost, F.lit(0)), available_units)
    half_cents = F.call_function(
        "div",
        (2 * stock_value).cast(UNITS) * issued_units,
        F.nullifzero(available_units),
    )
    cost = coalesce_zero(F.shiftright(half_cents + 1, 1))
    return _build_account_struct(
        cost,
        available_units - issued_units,
        stock_value - cost,
        units_to_cost - issued_units,
    )
