import pytest
from pyspark.sql import functions as F

from tallyhouse.functions.student_t import critical_value, two_sided_p
from tests.helpers import evaluate, t_tail

DEGREES_OF_FREEDOM = [1, 2, 3, 4, 9, 30, 199, 200, 201, 202, 5_000]


def test_critical_values_match_published_tables(spark):
    actual = evaluate(
        spark, "n long", [1, 4, 120, 10**12], critical_value(F.col("n"), 0.95)
    )
    assert actual == pytest.approx([12.706205, 2.776445, 1.979930, 1.959964], abs=1e-6)


@pytest.mark.parametrize("confidence", [0.5, 0.95, 0.999])
def test_critical_values_give_expected_tail_probability(spark, confidence):
    actual = evaluate(
        spark, "n long", DEGREES_OF_FREEDOM, critical_value(F.col("n"), confidence)
    )
    tails = [t_tail(t, dof) for t, dof in zip(actual, DEGREES_OF_FREEDOM)]
    assert tails == pytest.approx([1 - confidence] * len(DEGREES_OF_FREEDOM), rel=1e-8)


def test_critical_value_handles_invalid_arguments(spark):
    assert evaluate(spark, "n long", [0, None], critical_value(F.col("n"), 0.95)) == [
        None,
        None,
    ]
    with pytest.raises(ValueError, match="between 0 and 1"):
        critical_value(F.col("n"), 95)


def test_p_values_match_the_integrated_density(spark):
    cases = [
        (t, n)
        for t in (0.0, 1e-4, -0.9, 1.0, 2.5, -9.0, 30.0)
        for n in (1.0, 6.15, 4000.5)
    ]
    p_value = two_sided_p(F.col("t"), F.col("n"))
    actual = evaluate(
        spark, "t double, n double", [*cases, (None, 3.0), (1.0, None)], p_value
    )
    assert actual[:-2] == pytest.approx(
        [t_tail(*case) for case in cases], rel=1e-8, abs=0
    )
    assert actual[-2:] == [None, None]
