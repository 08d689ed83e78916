"""Machine learning jobs for orders and customers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import DAY, instant
from rowtide.models import cancellation
from rowtide.models.recommend import recommend
from rowtide.models.segments import assign_segments
from rowtide.operators.changelog import is_insert
from rowtide.operators.sales import customer_summary
from rowtide.sources.dataset import read_dumps, read_table
from rowtide.sources.folders import materialize, new_folder

# Leave a one-week gap after the training period so that all training labels are final before scoring starts.
TRAIN_UNTIL = instant("2025-10-27")
SCORE_FROM = instant("2025-11-03")
SCORE_UNTIL = instant("2025-11-17")


def predict_order_cancellation(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    train_until: datetime = TRAIN_UNTIL,
    score_from: datetime = SCORE_FROM,
    score_until: datetime = SCORE_UNTIL,
) -> DataFrame:
    """Score new orders by their risk of being deleted within a week.

    Trains and saves a model on orders placed before ``train_until``, then uses the saved model to score orders placed
    between ``score_from`` (inclusive) and ``score_until`` (exclusive). ``cancelled`` is the ground-truth label.
    """
    model_path = f"{out or new_folder(spark, 'cancellation')}/model"
    orders = materialize(
        cancellation.label_orders(
            read_table(spark, data_dir, "order_log"), within=7 * DAY
        )
    )
    order_ts = F.col("commit_ts")
    cancellation.train(orders.filter(order_ts < train_until), model_path)
    predictions = cancellation.score(
        orders.filter((order_ts >= score_from) & (order_ts < score_until)), model_path
    )
    return predictions.select(F.col("id").alias("order_id"), "cancelled", "score")


def segment_customers(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster customers with at least one order into ``num_segments`` segments for targeting.

    The features are order count, distinct product count and spend.
    """
    buyers = customer_summary(**read_dumps(spark, data_dir)).filter(
        F.col("order_count") > 0
    )
    spend = F.greatest("spend", F.lit(0)).alias("spend")
    features = buyers.select("customer_id", "order_count", "distinct_products", spend)
    return assign_segments(
        features, ["order_count", "distinct_products", "spend"], num_segments
    )


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    train_until: datetime = SCORE_FROM,
    top_n: int = 10,
) -> DataFrame:
    """Recommend to each buyer ``top_n`` products they haven't bought, based on purchases by similar buyers.

    The model is trained only on orders placed before ``train_until``. Rank 1 is the strongest recommendation.
    """
    new_orders = read_table(spark, data_dir, "order_log").filter(
        is_insert() & (F.col("commit_ts") < train_until)
    )
    return recommend(new_orders.dropna(subset=["customer_id", "product_id"]), top_n)
