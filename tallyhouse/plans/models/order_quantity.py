"""Recommend order quantities that balance bulk discounts against freight and holding costs.

Implements the economic order quantity (EOQ) model with all-units discounts (Harris, 1913; Hadley
and Whitin, 1963). With yearly demand D, unit cost c, cost per order K and yearly holding rate h,
the yearly cost of ordering q units at a time is

    D * c + K * D / q + h * c * q / 2

Only discounts observed in the purchase history for that vendor and product are considered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import as_money
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.plans.summary.lines import paid_orders
from tallyhouse.plans.summary.totals import PRODUCT_KEYS, freight_totals, sales_totals
from tallyhouse.session import materialize

# Keep the current order size if the recommendation is within this relative tolerance.
_ORDER_SIZE_TOLERANCE = 0.1


def recommend_order_sizes(
    purchases: DataFrame,
    sales: DataFrame,
    invoices: DataFrame,
    years: float = 1.0,
    holding_rate: float = 0.25,
    max_cover_years: float = 1.0,
) -> DataFrame:
    """Compute a ``recommended_quantity`` for each vendor and product with a paid order.

    ``years`` is the period the inputs cover, ``holding_rate`` is the yearly cost per dollar of
    stock, and orders are capped at ``max_cover_years`` of demand. ``advice`` is relative to the
    historical mean order size: 'order more', 'order less', 'keep', or 'stop' for a product with no
    sales. ``yearly_saving`` can be negative if current orders are cheaper only because they exceed
    the cap.
    """
    if min(years, holding_rate, max_cover_years) <= 0:
        raise ValueError("The years, holding rate and cover must all be positive")
    order_sizes = materialize(_aggregate_by_order_size(purchases))
    product_stats = _compute_product_stats(order_sizes, sales, invoices, years)
    demand = F.col("yearly_demand")
    order_cost = F.col("order_cost")

    def compute_yearly_cost(quantity: Column, unit_cost: Column) -> Column:
        holding_cost = holding_rate * unit_cost * quantity / 2
        return demand * (unit_cost + order_cost / quantity) + holding_cost

    # A discount applies at or above its observed quantity; the single-unit tier is undiscounted.
    price_factor = (F.col("paid") / F.col("before_rebates")).alias("price_factor")
    base_tier = product_stats.select(
        *PRODUCT_KEYS, F.lit(1).alias("quantity"), F.lit(1.0).alias("price_factor")
    )
    tiers = order_sizes.select(*PRODUCT_KEYS, "quantity", price_factor).unionByName(
        base_tier
    )

    unit_cost = F.col("base_cost") * F.col("price_factor")
    max_quantity = F.greatest(F.ceil(demand * max_cover_years), F.lit(1))
    eoq = F.sqrt(2 * order_cost * demand / (holding_rate * unit_cost))
    # Round the EOQ to the adjacent integer with the lower cost.
    rounded_eoq = F.ceil(F.sqrt(eoq * eoq + 0.25) - 0.5)
    order_size = F.greatest(F.col("quantity"), F.least(rounded_eoq, max_quantity))
    candidate = F.struct(
        compute_yearly_cost(order_size, unit_cost).alias("cost"),
        order_size.alias("size"),
        unit_cost.alias("unit_cost"),
    )
    best_candidates = (
        join_aggregates(tiers, product_stats, *PRODUCT_KEYS, how="inner")
        .filter(F.col("quantity") <= max_quantity)
        .groupBy(*product_stats.columns)
        .agg(F.min(candidate).alias("best"))
    )

    current_quantity = F.col("current_quantity")
    has_demand = demand > 0
    quantity = F.when(has_demand, F.col("best.size")).otherwise(0)
    new_cost = F.when(has_demand, F.col("best.cost")).otherwise(0)
    saving = (
        compute_yearly_cost(current_quantity, F.col("current_unit_cost")) - new_cost
    )
    advice = (
        F.when(~has_demand, "stop")
        .when(quantity > current_quantity * (1 + _ORDER_SIZE_TOLERANCE), "order more")
        .when(quantity < current_quantity * (1 - _ORDER_SIZE_TOLERANCE), "order less")
        .otherwise("keep")
    )
    return best_candidates.select(
        *PRODUCT_KEYS,
        demand,
        "units_in_stock",
        as_money(order_cost).alias("order_cost"),
        current_quantity,
        as_money(F.col("current_unit_cost")).alias("current_unit_cost"),
        quantity.alias("recommended_quantity"),
        as_money(F.when(has_demand, F.col("best.unit_cost"))).alias(
            "expected_unit_cost"
        ),
        as_money(quantity * F.col("best.unit_cost") / 2).alias("mean_stock_value"),
        as_money(saving).alias("yearly_saving"),
        advice.alias("advice"),
    )


def _aggregate_by_order_size(purchases: DataFrame) -> DataFrame:
    """Aggregate order count, amount paid and cost before rebates by product and order quantity."""
    list_cost = F.sum("purchaseprice_cents") / 100 * F.col("quantity")
    return (
        paid_orders(purchases)
        .groupBy(*PRODUCT_KEYS, "quantity")
        .agg(
            F.count("*").alias("orders"),
            (F.sum("dollars_cents") / 100).alias("paid"),
            list_cost.alias("before_rebates"),
        )
    )


def _compute_product_stats(
    order_sizes: DataFrame, sales: DataFrame, invoices: DataFrame, years: float
) -> DataFrame:
    """Compute each product's purchase statistics, demand and vendor freight per order line."""
    units = F.sum(F.col("quantity") * F.col("orders"))
    purchase_stats = order_sizes.groupBy(*PRODUCT_KEYS).agg(
        units.alias("units_bought"),
        (units / F.sum("orders")).alias("current_quantity"),
        (F.sum("paid") / units).alias("current_unit_cost"),
        (F.sum("before_rebates") / units).alias("base_cost"),
    )
    freight = F.greatest(F.col("freightcost").cast("double"), F.lit(0.0))
    order_costs = (
        order_sizes.groupBy("vendornumber")
        .agg(F.sum("orders").alias("orders"))
        .join(freight_totals(invoices), "vendornumber", "left")
        .select("vendornumber", (freight / F.col("orders")).alias("order_cost"))
    )
    units_sold = F.greatest("totalsalesquantity", F.lit(0))
    product_stats = purchase_stats.join(
        sales_totals(sales), PRODUCT_KEYS, "left"
    ).select(
        *PRODUCT_KEYS,
        "current_quantity",
        "current_unit_cost",
        "base_cost",
        (units_sold / years).alias("yearly_demand"),
        F.greatest(F.col("units_bought") - units_sold, F.lit(0)).alias(
            "units_in_stock"
        ),
    )
    return materialize(join_aggregates(product_stats, order_costs, "vendornumber"))
