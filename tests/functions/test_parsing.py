import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType

from tallyhouse.functions.parsing import (
    read_as,
    read_cents,
    read_date,
    read_integer,
    read_money,
)
from tests.helpers import evaluate


def parse_texts(spark, texts, parser, *args):
    expression = parser(F.col("text"), *args)
    return dict(zip(texts, evaluate(spark, "text string", texts, expression)))


def test_integers_allow_sign_leading_zeros_and_whitespace(spark):
    cases = {"010": 10, "+10": 10, " -7\t": -7, "\r\n3\n": 3, str(2**63 - 1): 2**63 - 1}
    assert parse_texts(spark, cases, read_integer) == cases


def test_invalid_integers_parse_to_null(spark):
    texts = [
        None,
        "",
        " ",
        "+",
        "10.0",
        "1e2",
        "1,200",
        "1_000",
        "1 2",
        "١٢",
        "1\x00",
        str(2**63),
    ]
    assert parse_texts(spark, texts, read_integer) == dict.fromkeys(texts)


def test_money_rounds_half_away_from_zero(spark):
    cases = {"1.005": "1.01", "-1.005": "-1.01", "0.004": "0"}
    cases |= {" .5 ": "0.5", "2.": "2", "+1E2": "100"}
    expected = {text: Decimal(amount) for text, amount in cases.items()}
    assert parse_texts(spark, cases, read_money) == expected


def test_invalid_money_parses_to_null(spark):
    texts = [
        None,
        "",
        ".",
        "$5",
        "1,234",
        "(5)",
        "NaN",
        "+-3",
        "١٢",
        "1e16",
        "1e999999999",
    ]
    texts.append("9999999999999999.995")
    assert parse_texts(spark, texts, read_money) == dict.fromkeys(texts)


def test_money_accepts_exponents_of_any_size(spark):
    cases = dict.fromkeys(
        ["1e-10000", "-1e-999999999", "0e10000", f"7e-{'9' * 500}"], 0
    )
    cases |= {f"0.{'0' * 20_000}25e20001": Decimal("2.5"), f"1e{'0' * 50}2": 100}
    assert parse_texts(spark, cases, read_money) == cases


def test_fast_paths_match_reference_parser(spark):
    rng = random.Random(9)
    tokens = [*"00112599..--+eEaf x\t\n\0", "99999999", ".00", "١"]
    texts = {"".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(30_000)}

    def parse_exact(text, pattern, scale, limit):
        if not re.fullmatch(pattern, text.strip(" \t\r\n")):
            return None
        if not 1e-9 < abs(float(text)) < 1e30:
            return 0 if abs(float(text)) < 1 else None
        number = (Decimal(text) * scale).to_integral_value(ROUND_HALF_UP)
        return number if abs(number) < limit else None

    amount_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    expected_integers = {
        text: parse_exact(text, "[+-]?[0-9]+", 1, 2**63) for text in texts
    }
    expected_cents = {
        text: parse_exact(text, amount_pattern, 100, 10**18) for text in texts
    }
    assert parse_texts(spark, texts, read_integer) == expected_integers
    assert parse_texts(spark, texts, read_cents) == expected_cents


def test_dates_must_be_valid_and_in_strict_iso_format(spark):
    texts = [
        None,
        "",
        "2024-02-30",
        "2024-1-5",
        "2024",
        " 2024-01-05",
        "2024-01-05 00:00",
    ]
    cases = dict.fromkeys([*texts, "2024-01-05\n", "0000-01-01"])
    cases |= {"2024-02-29": date(2024, 2, 29), "1900-01-01": date(1900, 1, 1)}
    assert parse_texts(spark, cases, read_date) == cases


def test_read_as_returns_null_for_unparseable_values(spark):
    assert (
        parse_texts(spark, ["7", str(2**31)], read_as, IntegerType())[str(2**31)]
        is None
    )
    assert parse_texts(spark, ["1.5", "NaN"], read_as, DoubleType()) == {
        "1.5": 1.5,
        "NaN": None,
    }
    assert parse_texts(spark, ["true", "?"], read_as, BooleanType()) == {
        "true": True,
        "?": None,
    }
