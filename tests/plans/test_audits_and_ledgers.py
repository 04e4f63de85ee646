import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.plans.audits import names
from tallyhouse.plans.audits import queries as audits
from tallyhouse.plans.definitions import build_sql_query
from tallyhouse.plans.ledgers import finance, inventory
from tallyhouse.plans.ledgers import queries as ledgers
from tallyhouse.plans.summary import queries as summary
from tallyhouse.plans.summary.stored import load_stored_summary
from tallyhouse.sources.raw import INVOICES, PURCHASES, SALES
from tests.helpers import assert_rows_equal, connect_duckdb, make_raw_df


def sum_column(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_reconciliations_match_summary_totals(spark, any_dir):
    summary_df = load_stored_summary(spark, any_dir)
    reconciliation_df = audits.purchase_reconciliation(spark, any_dir)
    assert sum_column(reconciliation_df, "summary_dollars") == sum_column(
        summary_df, "totalpurchasedollars"
    )
    total_sales = sum_column(summary.sales_totals(spark, any_dir), "totalsalesdollars")
    misstated_sales = sum_column(
        audits.sales_reconciliation(spark, any_dir), "misstated_dollars"
    )
    assert total_sales + misstated_sales == sum_column(summary_df, "totalsalesdollars")


def test_name_variants_match_python_reference(spark, any_dir):
    purchases = pq.read_table(f"{any_dir}/purchases.parquet").to_pydict()
    expected = []
    for column, padding in [("vendorname", " "), ("description", "")]:
        counts = Counter(
            text.strip(padding) for text in purchases[column] if text is not None
        )
        spellings_by_tokens = defaultdict(list)
        for spelling in counts:
            tokens = re.findall(
                r"[^ \t\r\n]+", unicodedata.normalize("NFC", spelling).upper()
            )
            spellings_by_tokens[tuple(tokens)].append(spelling)
        for tokens, spellings in spellings_by_tokens.items():
            if tokens and len(spellings) > 1:
                preferred = min(
                    spellings, key=lambda text: (-counts[text], text.encode())
                )
                expected += [
                    (column, text, counts[text], preferred) for text in spellings
                ]
    assert expected
    assert_rows_equal(audits.name_variants(spark, any_dir), expected)


def test_vendor_linking_is_transitive_and_ignores_blank_names(spark):
    linked_rows = [
        (str(vendor), f"name {vendor + offset}")
        for vendor in range(40)
        for offset in (0, 1)
    ]
    unlinked_rows = [
        ("90", ""),
        ("91", " "),
        ("92", None),
        ("093", "NAME 1"),
        ("x", "name 1"),
    ]
    actual = names.group_linked_vendors(
        make_raw_df(spark, PURCHASES, linked_rows + unlinked_rows)
    )
    singletons = [(90, 90, 1, 0), (91, 91, 1, 0), (92, 92, 1, 0), (93, 93, 1, 1)]
    assert_rows_equal(
        actual, [(vendor, 0, 40, 41) for vendor in range(40)] + singletons
    )


def assert_proportional_allocation(allocation):
    by_vendor = defaultdict(list)
    for row in allocation:
        by_vendor[row.vendornumber].append(row)
    for rows in by_vendor.values():
        freight = rows[0].vendor_freight
        spend = sum(row.spend for row in rows)
        assert sum(row.allocated_freight for row in rows) == freight
        for row in rows:
            exact_share = Fraction(freight) * Fraction(row.spend) / Fraction(spend)
            assert abs(Fraction(row.allocated_freight) - exact_share) < Fraction(1, 100)


def test_freight_allocation_is_proportional_and_deterministic(spark, any_dir, request):
    allocation = ledgers.freight_allocation(spark, any_dir).collect()
    assert_proportional_allocation(allocation)
    products_sql = f"""
        SELECT vendornumber, brand, sum(dollars) AS spend, coalesce(any_value(freightcost), 0)
        FROM ({build_sql_query("valid_purchases")})
        LEFT JOIN ({build_sql_query("freight_by_vendor")}) USING (vendornumber)
        GROUP BY ALL HAVING spend > 0"""
    assert_rows_equal(
        [row[:4] for row in allocation],
        connect_duckdb(any_dir).sql(products_sql).fetchall(),
    )
    request.getfixturevalue("many_partitions")
    assert_rows_equal(ledgers.freight_allocation(spark, any_dir), allocation)


def test_freight_allocation_handles_credits_and_large_amounts(spark):
    spend_by_vendor = {
        "1": ["1"] * 7,
        "2": ["9999999999999999.99", "0.01", "3333333333333333"],
    }
    purchase_rows = [
        (vendor, None, str(brand), None, "1", "1", dollars)
        for vendor, amounts in spend_by_vendor.items()
        for brand, dollars in enumerate(amounts)
    ]
    invoices_df = make_raw_df(
        spark, INVOICES, [("1", "-0.05"), ("2", "9999999999999999.99")]
    )
    allocation = finance.allocate_freight(
        make_raw_df(spark, PURCHASES, purchase_rows), invoices_df
    ).collect()
    assert len(allocation) == len(purchase_rows)
    assert_proportional_allocation(allocation)


def test_product_net_profit_counts_each_row_once_and_deducts_allocated_freight(
    spark, any_dir
):
    freight = {
        row[:2]: row[-1] for row in ledgers.freight_allocation(spark, any_dir).collect()
    }
    products_sql = f"""
        SELECT vendornumber, brand, sum(salesdollars), sum(dollars), sum(excisetax)
        FROM (({build_sql_query("valid_purchases")}) UNION ALL BY NAME
              ({build_sql_query("valid_sales")}))
        GROUP BY ALL"""
    expected = []
    for vendor, brand, *sums in connect_duckdb(any_dir).sql(products_sql).fetchall():
        revenue, *costs = [
            amount or 0 for amount in (*sums, freight.get((vendor, brand)))
        ]
        profit = revenue - sum(costs)
        margin = revenue and (100 * profit / revenue).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        expected.append((vendor, brand, revenue, *costs, profit, margin))
    assert_rows_equal(
        ledgers.product_net_profit(spark, any_dir).dropna(subset=["brand"]), expected
    )


def test_product_net_profit_sums_to_vendor_net_profit(spark, any_dir):
    agg_exprs = [F.sum(name) for name in ("freight", "net_profit")]
    actual = (
        ledgers.product_net_profit(spark, any_dir)
        .groupBy("vendornumber")
        .agg(*agg_exprs)
        .collect()
    )
    vendor_rows = (
        connect_duckdb(any_dir).execute(build_sql_query("vendor_net_profit")).fetchall()
    )
    expected = [
        (vendor, freight, profit) for vendor, *_, freight, profit, _ in vendor_rows
    ]
    assert_rows_equal(
        *([row for row in rows if any(row[1:])] for rows in (actual, expected))
    )


def test_oversold_units_are_costed_by_the_next_receipt(spark):
    receipts = [
        ("2", "0.05", "2024-01-09"),
        ("4", "10", "2024-04-30"),
        ("-1", "3", "2024-04-01"),
    ]
    sales = [("1", "2024-01-02"), ("3", "2024-02-01"), ("-5", "2024-05-01")]
    actual = inventory.cost_of_goods_sold(
        make_raw_df(
            spark,
            PURCHASES,
            [("1", None, "7", None, "1", *receipt) for receipt in receipts],
        ),
        make_raw_df(
            spark, SALES, [("1", "7", units, *[None] * 4, day) for units, day in sales]
        ),
    )
    monthly_costs_df = actual.select(
        F.month("month_start"), F.col("cost_of_sales") * 100, "uncosted_units"
    )
    assert_rows_equal(monthly_costs_df, [(1, 3, 0), (2, 2, 2), (4, 500, 0), (5, 0, -5)])


def test_sales_consume_lots_fifo_with_lowest_cost_as_tiebreaker(spark):
    lots = [
        ("3", "2024-12-01"),
        ("2", "2024-12-01"),
        ("9", "2024-01-01"),
        ("1", "2024-12-30"),
    ]
    purchase_rows = [
        ("1", None, "7", None, cost, "10", None, day) for cost, day in lots
    ]
    sales_df = make_raw_df(
        spark, SALES, [("1", "07", "25"), ("1", "7", "-1"), ("2", "7", "99")]
    )
    actual = inventory.stock_ageing(
        make_raw_df(spark, PURCHASES, purchase_rows), sales_df, date(2024, 12, 31)
    )
    assert_rows_equal(
        actual.select("units_left", "unsold_value", "age_days"),
        [(6, 18, 30), (10, 10, 1)],
    )
