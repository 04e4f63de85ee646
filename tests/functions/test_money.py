import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_mean, money_sum, percentage, ratio, share
from tests.helpers import evaluate, to_decimals, make_df

PAIR_SCHEMA = "a decimal(18,2), b decimal(18,2)"


def half_away(quotient: Fraction) -> Decimal:
    hundredths = math.floor(abs(quotient) * 100 + Fraction(1, 2))
    return Decimal(hundredths if quotient >= 0 else -hundredths) / 100


def half_even(quotient: Fraction) -> Decimal:
    return Decimal(round(quotient * 100)) / 100


@pytest.mark.parametrize(
    "function, factor, rounding",
    [(ratio, 1, half_away), (percentage, 100, half_away), (share, 100, half_even)],
)
def test_quotient_rounding_matches_exact_fractions(spark, function, factor, rounding):
    rng = random.Random(5)
    cents = [(n, d) for n in range(-40, 41) for d in (8, -200, 20_000, 3)]
    cents += [
        (rng.randrange(-(10**13), 10**13), rng.randrange(1, 10**9)) for _ in range(500)
    ]
    # Near-ties: as close to a rounding boundary as amounts of this magnitude can get.
    cents += [(10**12 + offset, 2 * 10**14 + 1) for offset in (0, 1)] + [
        (10**10, 2 * 10**14 + 1)
    ]
    pairs = [(Decimal(n) / 100, Decimal(d) / 100) for n, d in cents]
    expected = [rounding(Fraction(n, d) * factor) for n, d in cents]
    assert (
        evaluate(spark, PAIR_SCHEMA, pairs, function(F.col("a"), F.col("b")))
        == expected
    )


def test_handles_zero_divisors_and_null_operands(spark):
    pairs = [
        tuple(to_decimals(5, 0)),
        tuple(to_decimals(5, None)),
        tuple(to_decimals(None, 2)),
    ]
    a, b = F.col("a"), F.col("b")
    assert evaluate(spark, PAIR_SCHEMA, pairs, ratio(a, b)) == [0, None, None]
    assert evaluate(spark, PAIR_SCHEMA, pairs, percentage(a, b)) == [0, None, None]
    assert evaluate(spark, PAIR_SCHEMA, pairs, share(a, b)) == [None, None, None]


def test_equal_means_produce_identical_doubles(spark):
    groups = {
        "three": to_decimals(0.1, 0.2, 0.3),
        "one": to_decimals(0.2, None),
        "none": to_decimals(None),
    }
    rows = [(name, amount) for name, amounts in groups.items() for amount in amounts]
    grouped = make_df(spark, "name string, a decimal(18,2)", rows).groupBy("name")
    assert dict(grouped.agg(exact_mean("a")).collect()) == {
        "three": 0.2,
        "one": 0.2,
        "none": None,
    }
    assert dict(grouped.agg(money_sum("a")).collect())["none"] == 0
