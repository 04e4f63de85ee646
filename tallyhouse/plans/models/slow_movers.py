"""Predict from purchase data alone whether a product will sell fewer units than were purchased."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import coalesce_zero
from tallyhouse.operators.joins import join_aggregates
from tallyhouse.session import materialize

# Brand IDs divisible by this are held out for evaluation: scored, but excluded from training.
HOLDOUT_MODULUS = 5

_NUM_FOLDS = 5
# Row count at which a vendor's own rate and the base rate have equal weight.
_VENDOR_SMOOTHING = 20
_L2_REG_PARAM = 0.003


def score_slow_movers(summary: DataFrame) -> DataFrame:
    """Predict ``slow_probability`` for each summary row using logistic regression.

    The label ``is_slow`` marks stock turnover below 1. Features are prices, volume, purchase
    totals, freight and the vendor's slow-mover rate on other products. Sales figures from
    ``held_out`` rows are never used for training or features.
    """
    labelled = summary.withColumns(
        {
            "is_slow": F.col("stockturnover") < 1,
            "held_out": F.col("brand") % HOLDOUT_MODULUS == 0,
        }
    )
    train_rows = labelled.filter(~F.col("held_out"))
    train_count, slow_count = train_rows.agg(
        F.count("*"), F.count_if("is_slow")
    ).first()
    base_rate = (slow_count + 1) / (train_count + 2)
    output_cols = ["vendornumber", "brand", "purchaseprice", "is_slow", "held_out"]
    if slow_count in (0, train_count):
        return labelled.select(*output_cols, F.lit(base_rate).alias("slow_probability"))

    features = [*_purchase_features(), _vendor_target_encoding(base_rate)]
    examples = materialize(
        join_aggregates(
            labelled, _count_by_vendor_fold(train_rows), "vendornumber"
        ).select(*output_cols, F.array(*features).alias("features"))
    )
    train_examples = examples.filter(~F.col("held_out")).select(
        array_to_vector("features").alias("features"),
        F.col("is_slow").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_L2_REG_PARAM, maxIter=50, tol=1e-4).fit(
        train_examples
    )
    terms = [
        F.col("features")[i] * float(weight)
        for i, weight in enumerate(model.coefficients)
    ]
    log_odds = sum(terms) + model.intercept
    return examples.select(
        *output_cols, (1 / (1 + F.exp(-log_odds))).alias("slow_probability")
    )


def _purchase_features() -> list[Column]:
    cost, price, volume, units, spend, freight = map(
        _signed_log,
        [
            "purchaseprice",
            "actualprice",
            "volume",
            "totalpurchasequantity",
            "totalpurchasedollars",
            "freightcost",
        ],
    )
    has_no_purchases = (F.col("totalpurchasequantity") <= 0).cast("double")
    return [cost, price - cost, volume, units, spend, freight, has_no_purchases]


def _signed_log(name: str) -> Column:
    return F.signum(name) * F.log1p(F.abs(F.col(name).cast("double")))


def _fold_id() -> Column:
    return F.pmod(F.hash("brand"), _NUM_FOLDS)


def _count_by_vendor_fold(train_rows: DataFrame) -> DataFrame:
    """Count each vendor's total and slow-moving rows per brand fold."""
    fold_masks = [_fold_id() == fold for fold in range(_NUM_FOLDS)]
    return train_rows.groupBy("vendornumber").agg(
        F.array(*[F.count_if(mask) for mask in fold_masks]).alias("fold_rows"),
        F.array(*[F.count_if(mask & F.col("is_slow")) for mask in fold_masks]).alias(
            "fold_slow"
        ),
    )


def _vendor_target_encoding(base_rate: float) -> Column:
    """Return the vendor's smoothed slow-mover rate, computed out of fold to avoid label leakage."""

    def sum_out_of_fold(counts_col: str) -> Column:
        return coalesce_zero(
            sum(F.col(counts_col)[fold] for fold in range(_NUM_FOLDS))
            - F.col(counts_col)[_fold_id()]
        )

    smoothed_slow_count = sum_out_of_fold("fold_slow") + _VENDOR_SMOOTHING * base_rate
    return smoothed_slow_count / (sum_out_of_fold("fold_rows") + _VENDOR_SMOOTHING)
