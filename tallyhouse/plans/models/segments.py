"""Split products into four segments by sales and margin, using k-means instead of fixed cutoffs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.spread import sample_variance
from tallyhouse.operators.kmeans import fit_centroids, nearest_centroid
from tallyhouse.session import materialize

FEATURES = ["sales_z", "margin_z"]
# Start with one centroid per quadrant, so the fit is at least as good as a quadrant split:
# 0 low sales and margin, 1 low sales with high margin, 2 high sales with low margin, 3 both high.
INITIAL_CENTROIDS = [(-1.0, -1.0), (-1.0, 1.0), (1.0, -1.0), (1.0, 1.0)]


def segment_brands(brands: DataFrame) -> DataFrame:
    """Cluster products by the z-scores of their log revenue and mean margin."""
    revenue = F.greatest(F.col("totalsalesdollars").cast("double"), F.lit(0.01))
    unscaled = materialize(
        brands.select("description", F.log(revenue), "profitmargin").toDF(
            "description", *FEATURES
        )
    )
    stats = unscaled.agg(
        *[F.array(F.avg(c), F.sqrt(sample_variance(c))) for c in FEATURES]
    ).first()
    scaled = unscaled.withColumns({c: _z_score(c, *s) for c, s in zip(FEATURES, stats)})
    centroids = fit_centroids(scaled, FEATURES, INITIAL_CENTROIDS)
    return scaled.withColumn("segment", nearest_centroid(FEATURES, centroids))


def _z_score(col_name: str, mean: float | None, std: float | None) -> Column:
    return (F.col(col_name) - mean) / std if std else F.lit(0.0)
