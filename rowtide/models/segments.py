"""Customer segmentation by purchasing behaviour."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.sources.folders import materialize

_KMEANS_RUNS = 2


def assign_segments(
    df: DataFrame, feature_cols: Sequence[str], n_segments: int, seed: int = 42
) -> DataFrame:
    """Add a zero-based ``segment`` column by running k-means on the non-negative ``feature_cols``.

    Features are transformed with ln(1 + x) and standardized to mean 0 and variance 1, so that outliers don't
    form their own segments. K-means can converge to a poor local optimum, so the lowest-cost run is kept.
    """
    df = materialize(df)
    log_features = [F.log1p(F.col(name).cast("double")) for name in feature_cols]
    stats = df.agg(
        *[F.struct(F.avg(value), F.stddev_pop(value)) for value in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return df.withColumn("segment", F.lit(0))

    scaled = [
        (value - mean) / stddev if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(log_features, stats)
    ]
    featurized = df.withColumn("features", array_to_vector(F.array(*scaled)))
    k_means = KMeans(k=n_segments, predictionCol="segment", tol=1e-2, maxIter=50)
    models = [
        k_means.setSeed(seed + run).fit(featurized) for run in range(_KMEANS_RUNS)
    ]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(featurized)
        .drop("features")
    )
