"""Predict the risk that a new order will soon be deleted, using a model trained on the change history."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, elapsed, to_micros, period_index
from rowtide.operators.changelog import deduplicate_changes, is_delete, is_insert
from rowtide.operators.shapes import union_all
from rowtide.operators.skew import skew_join
from rowtide.sources.folders import materialize

_QUANTITY_THRESHOLDS = (1, 2, 3, 4, 5, 10)
_TX_SIZE_THRESHOLDS = (2, 3, 5)
_TIME_OF_DAY_BUCKETS = 8


def label_orders(order_log: DataFrame, within: timedelta) -> DataFrame:
    """Return each order as of its first insert, labelled ``cancelled`` if it was deleted ``within`` the given time.

    ``tx_size`` is the number of changes committed in the order's transaction.
    """
    insert_cols = ["tx_id", "commit_ts", "quantity"]
    log = order_log.select(
        "id",
        "lsn",
        "seq",
        is_insert().alias("is_new"),
        is_delete().alias("is_gone"),
        *insert_cols,
    )
    changes = materialize(deduplicate_changes(log).drop("seq"))
    orders = (
        changes.filter("is_new")
        .groupBy("id")
        .agg(*[F.min_by(name, "lsn").alias(name) for name in ["lsn", *insert_cols]])
    )

    deletes = (
        changes.filter("is_gone")
        .select("id", "lsn", "commit_ts")
        .toDF("id", "delete_lsn", "delete_ts")
    )
    in_window = (F.col("delete_lsn") > F.col("lsn")) & (
        elapsed("commit_ts", "delete_ts") <= to_micros(within)
    )
    cancelled = (
        skew_join(deletes, orders, ["id"], "inner")
        .filter(in_window)
        .select("id", F.lit(True).alias("cancelled"))
    )

    tx_keys = ["tx_id", "commit_ts"]
    tx_sizes = changes.groupBy(*tx_keys).agg(F.count("*").alias("tx_size"))
    labelled = orders.join(cancelled.distinct(), "id", "left").fillna(
        {"cancelled": False}
    )
    return skew_join(labelled, tx_sizes, tx_keys, measure_on=changes)


def _categorical_features() -> dict[str, Column]:
    """Return the order feature columns. Each has low cardinality, so outlier quantities can't dominate."""

    def cap_positive(name: str, upper_bound: int) -> Column:
        return F.when(F.col(name) > 0, F.least(F.col(name), F.lit(upper_bound)))

    return {
        "units": cap_positive("quantity", _QUANTITY_THRESHOLDS[-1]),
        "company": cap_positive("tx_size", _TX_SIZE_THRESHOLDS[-1]),
        "part_of_day": F.pmod(
            period_index("commit_ts", DAY / _TIME_OF_DAY_BUCKETS),
            F.lit(_TIME_OF_DAY_BUCKETS),
        ),
    }


def _encode_features() -> Column:
    """Encode the categorical features as a vector of binary indicators, so nulls need no imputation."""
    indicators = [
        *[F.col("units") >= threshold for threshold in _QUANTITY_THRESHOLDS],
        *[F.col("company") >= threshold for threshold in _TX_SIZE_THRESHOLDS],
        *[F.col("part_of_day") == bucket for bucket in range(_TIME_OF_DAY_BUCKETS)],
        F.isnull("company"),
    ]
    return array_to_vector(
        F.array(*[F.when(indicator, 1.0).otherwise(0.0) for indicator in indicators])
    )


def train(orders: DataFrame, path: str) -> None:
    """Fit a logistic regression to labelled orders and save it at ``path``.

    One example per class with null features is added as a prior, so training succeeds even on an empty history.
    """
    prior = orders.sparkSession.range(2).select((F.col("id") == 1).alias("cancelled"))
    label = F.col("cancelled").cast("double").alias("label")
    examples = union_all([orders, prior]).select(
        label,
        *[feature.alias(name) for name, feature in _categorical_features().items()],
    )
    # Aggregate identical examples into one weighted row, so the cost per iteration doesn't grow with the history.
    counts = examples.groupBy(*examples.columns).agg(
        F.count("*").cast("double").alias("weight")
    )
    weighted = materialize(counts).withColumn("features", _encode_features())
    LogisticRegression(weightCol="weight", regParam=0.01, tol=1e-4).fit(weighted).save(
        path
    )


def score(orders: DataFrame, path: str) -> DataFrame:
    """Add ``score``, the cancellation probability predicted by the model saved at ``path``."""
    featurized = orders.withColumns(_categorical_features()).withColumn(
        "features", _encode_features()
    )
    scored = LogisticRegressionModel.load(path).transform(featurized)
    return scored.select(
        *orders.columns, vector_to_array("probability")[1].alias("score")
    )
