import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.labels import (
    dollar_label,
    fixed_label,
    grouped_label,
    percent_label,
)
from tallyhouse.functions.text import normalise_name
from tests.helpers import evaluate, to_decimals

LABEL_CASES = {
    dollar_label: {
        0: "$0",
        2.5: "$2",
        3.5: "$4",
        999: "$999",
        999.5: "$1000",
        1_000: "$1.00K",
        1_005: "$1.00K",
        1_015: "$1.02K",
        -1_500: "$-1.50K",
        999_999: "$1000.00K",
        1_000_000: "$1.00M",
        2_675_000: "$2.68M",
        1_225_000.01: "$1.23M",
        -(10**15): "$-1000000000.00M",
        None: None,
    },
    fixed_label: {64.965: "64.96", 64.975: "64.98", 1234.5: "1234.50", 0: "0.00"},
    grouped_label: {1234.5: "1,234.50", 0.125: "0.12", -1_000_000: "-1,000,000.00"},
    percent_label: {12.25: "12.2%", 12.35: "12.4%", 100: "100.0%", None: None},
}


@pytest.mark.parametrize("label", LABEL_CASES)
def test_formats_labels(spark, label):
    cases = LABEL_CASES[label]
    actual = evaluate(spark, "x decimal(20,3)", to_decimals(*cases), label(F.col("x")))
    assert actual == list(cases.values())


def test_normalises_unicode_case_and_whitespace_but_keeps_accents(spark):
    cases = {
        "Rose\N{COMBINING ACUTE ACCENT}": "ROSÉ",
        "Rose": "ROSE",
        " süß \t\r\n wein\n": "SÜSS WEIN",
        "a\N{NO-BREAK SPACE}b": "A\N{NO-BREAK SPACE}B",
        "\t": "",
        None: None,
    }
    assert evaluate(spark, "name string", cases, normalise_name(F.col("name"))) == list(
        cases.values()
    )
