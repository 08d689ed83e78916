"""Tests for approximation error bounds, sampled and synthetic data constraints, and model quality against baselines."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from rowtide.functions.times import DAY
from rowtide.model import TABLES
from rowtide.operators import partitions, sales
from rowtide.operators.samples import generate_tables, top_up_tables
from rowtide.plans.monitoring import delivery, volume
from rowtide.plans.sales import learning, reports
from rowtide.plans.source import samples
from rowtide.plans.topics import upkeep
from rowtide.session import default_settings
from rowtide.sources.dataset import LOG_NAMES
from tests.support import shop
from tests.support.tables import assert_same_rows, collect_rows, stored_rows


def deduplicate_changes(data_dir, log_name="order_log"):
    latest_first = sorted(stored_rows(data_dir, log_name), key=lambda row: -row["seq"])
    return list({(row["id"], row["lsn"]): row for row in latest_first}.values())


def test_approx_active_customers(spark, data_dir):
    buyers = defaultdict(set)
    for row in stored_rows(data_dir, "order_log"):
        if row["op"] == "c" and row["customer_id"] is not None:
            day = row["commit_ts"].date()
            for period in [
                ("day", day),
                ("week", day - day.weekday() * DAY),
                ("total", None),
            ]:
                buyers[period].add(row["customer_id"])
    estimates = {
        (grain, start): n
        for grain, start, n in reports.approx_active_customers(
            spark, data_dir
        ).collect()
    }
    assert estimates == {
        period: pytest.approx(len(ids), rel=0.05, abs=2)
        for period, ids in buyers.items()
    }


def test_buyer_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    columns = [
        "id AS customer_id",
        "'c' AS op",
        "timestamp_seconds(id % 3 * 86400) AS commit_ts",
    ]
    sketches_df = sales.daily_buyer_sketches(spark.range(900_000).selectExpr(*columns))
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 17_000
    estimates = sorted(
        row.customers for row in sales.buyers_by_period(sketches_df).collect()
    )
    assert estimates == pytest.approx([300_000] * 3 + [900_000] * 2, rel=0.05)


def test_approx_capture_lag(spark, data_dir):
    lags_by_table_date = defaultdict(list)
    for table, log_name in LOG_NAMES.items():
        for row in deduplicate_changes(data_dir, log_name):
            if row["op"] != "r":
                lag_ms = (row["captured_ts"] - row["commit_ts"]) // timedelta(
                    milliseconds=1
                )
                lags_by_table_date[table, row["commit_ts"].date()].append(lag_ms)
    actual = collect_rows(delivery.approx_capture_lag(spark, data_dir))
    assert len(actual) == len(lags_by_table_date)
    for row in actual:
        lags = sorted(lags_by_table_date[row["table_name"], row["commit_date"]])
        assert (row["changes"], row["max_ms"]) == (len(lags), lags[-1])
        for quantile, column in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            ranks = range(
                bisect_left(lags, row[column]) + 1, bisect_right(lags, row[column]) + 1
            )
            assert (
                min(abs(rank - quantile * len(lags)) for rank in ranks)
                <= 0.005 * len(lags) + 1
            )


def assert_hot_keys(result_df, exact_counts):
    """Check hot key estimates against ``exact_counts``, the message counts by topic and key."""
    totals = Counter()
    estimates = {(topic, key): n for topic, key, n in result_df.collect()}
    for (topic, _), n in exact_counts.items():
        totals[topic] += n
    assert {
        key for key, n in exact_counts.items() if n >= 0.001 * totals[key[0]]
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.0008 * totals[key[0]]
            and abs(estimate - exact_counts[key]) <= 0.0002 * totals[key[0]]
        )


def test_approx_hot_keys(spark, data_dir):
    keyed_messages = [
        row
        for row in stored_rows(data_dir, "topic_messages")
        if row["msg_key"] is not None
    ]
    exact_counts = Counter(
        (row["topic"], row["msg_key"].hex()) for row in keyed_messages
    )
    assert_hot_keys(upkeep.approx_hot_keys(spark, data_dir), exact_counts)


def test_hot_keys_when_cardinality_far_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 3 = 1 THEN -2 - floor(sqrt(id) / 2) ELSE id END"
    messages_df = spark.range(1_200_000, numPartitions=11).selectExpr(
        "'t' AS topic", f"unhex(hex({key_expr})) AS msg_key"
    )
    exact_counts = collect_rows(messages_df.groupBy("msg_key").count())
    result_df = partitions.frequent_keys(messages_df, share=0.001, error=0.0002)
    assert_hot_keys(
        result_df, {("t", row["msg_key"].hex()): row["count"] for row in exact_counts}
    )


def test_generated_tables_satisfy_constraints(spark, data_dir):
    customer_count = len(stored_rows(data_dir, "db_customers"))
    rows = collect_rows(samples.generate_sample_tables(spark, data_dir).orderBy("id"))
    customers, products, orders = (
        [row for row in rows if row["table_name"] == table] for table in TABLES
    )
    ids = range(1, customer_count + 1)
    assert [row["id"] for row in customers + products + orders] == [
        *ids,
        *ids,
        *range(1, 2 * customer_count + 1),
    ]
    assert len({row["email"] for row in customers}) == customer_count
    assert all(
        0 < len(row["name"]) <= 100 >= len(row["email"])
        and row["email"].count("@") == 1
        for row in customers
    )
    assert all(
        row["name"].isalpha() and Decimal("0.01") <= row["price"] < 1000
        for row in products
    )
    assert all(
        row["customer_id"] in ids
        and row["product_id"] in ids
        and 1 <= row["quantity"] <= 5
        for row in orders
    )


def test_generated_orders_are_uniform_independent_and_deterministic_across_parallelism(
    spark,
):
    orders_df = generate_tables(spark, customers=4, products=4, orders=80_000)["orders"]
    counts = collect_rows(
        orders_df.groupBy("customer_id", "product_id", "quantity").agg(
            F.count("*").alias("n"), F.sum("id")
        )
    )
    assert [row["n"] for row in counts] == pytest.approx(
        [1000] * 80, abs=5 * math.sqrt(1000)
    )
    with default_settings(spark, {"spark.sql.leafNodeDefaultParallelism": "3"}):
        regenerated_df = generate_tables(spark, customers=4, products=4, orders=80_000)[
            "orders"
        ]
        assert regenerated_df.exceptAll(orders_df).isEmpty()


def test_top_up_preserves_existing_rows_and_generates_valid_foreign_keys(
    spark, data_dir
):
    rows = collect_rows(samples.top_up_source_tables(spark, data_dir, growth=0.5))
    ids = {}
    for table in TABLES:
        existing_rows = stored_rows(data_dir, f"db_{table}")
        max_id, table_rows = max((row["id"] for row in existing_rows), default=0), [
            row for row in rows if row["table_name"] == table
        ]
        assert_same_rows(
            [row for row in table_rows if row["id"] <= max_id],
            [{**row, "table_name": table} for row in existing_rows],
        )
        new_rows, ids[table] = [row for row in table_rows if row["id"] > max_id], {
            row["id"] for row in table_rows
        }
        assert sorted(row["id"] - max_id for row in new_rows) == list(
            range(1, max(1, round(len(existing_rows) / 2)) + 1)
        )
    assert all(
        row["customer_id"] in ids["customers"] and row["product_id"] in ids["products"]
        for row in new_rows
    )


def test_top_up_skips_duplicate_emails_and_samples_uniformly_across_id_gaps(spark):
    tables = generate_tables(spark, customers=901, products=1, orders=0)
    # Existing customer 900 already has the email that would be generated for 901.
    tables["customers"] = (
        tables["customers"]
        .where("id IN (1, 2, 901)")
        .withColumn("id", F.least("id", F.lit(900)))
    )
    sizes = {"customers": 2, "products": 0, "orders": 40_000}
    updated_tables = top_up_tables(
        tables, sizes, lambda table, df: tables[table].unionByName(df)
    )
    order_counts = dict(
        updated_tables["orders"].groupBy("customer_id").count().collect()
    )
    assert order_counts == pytest.approx(
        dict.fromkeys([1, 2, 900, 902], 10_000), abs=500
    )


def test_sample_preserves_references_and_is_monotonic_in_probability(spark, data_dir):
    sampled = set(
        map(tuple, samples.sample_customers_with_orders(spark, data_dir).collect())
    )
    customer_count = len(stored_rows(data_dir, "db_customers"))
    customer_ids = {key for table, key in sampled if table == "customers"}
    orders = [
        row
        for row in stored_rows(data_dir, "db_orders")
        if row["customer_id"] in customer_ids
    ]
    product_ids = {row["product_id"] for row in orders} & {
        row["id"] for row in stored_rows(data_dir, "db_products")
    }
    assert abs(len(customer_ids) - 0.1 * customer_count) <= 1.5 * math.sqrt(
        customer_count
    )
    assert {key for table, key in sampled if table == "orders"} == {
        row["id"] for row in orders
    }
    assert {key for table, key in sampled if table == "products"} == product_ids
    assert sampled <= set(
        map(
            tuple,
            samples.sample_customers_with_orders(
                spark, data_dir, probability=0.5
            ).collect(),
        )
    )


def test_forecast_covers_every_hour_of_week(spark, data_dir):
    changes = [row for row in deduplicate_changes(data_dir) if row["op"] != "r"]
    hourly_counts = Counter(
        row["commit_ts"].replace(minute=0, second=0, microsecond=0) for row in changes
    )
    forecast_hours = [
        volume.FORECAST_FROM + timedelta(hours=hour) for hour in range(168)
    ]
    forecast = collect_rows(volume.forecast_change_volume(spark, data_dir))
    assert all(0 <= row.pop("predicted") < math.inf for row in forecast)
    assert_same_rows(
        forecast,
        [
            {"hour_start": hour, "actual": hourly_counts[hour]}
            for hour in forecast_hours
        ],
    )


def test_forecast_beats_mean_baseline_without_data_leakage(spark, large_dir, tmp_path):
    history = [
        row
        for row in deduplicate_changes(large_dir)
        if row["commit_ts"] < volume.FORECAST_FROM
    ]
    hourly_mean = sum(row["op"] != "r" for row in history) / (
        (volume.FORECAST_FROM - volume.LEARN_FROM) / timedelta(hours=1)
    )
    forecast = collect_rows(volume.forecast_change_volume(spark, large_dir))
    total_abs_error = sum(abs(row["predicted"] - row["actual"]) for row in forecast)
    assert total_abs_error < 0.8 * sum(
        abs(hourly_mean - row["actual"]) for row in forecast
    )
    history_only_forecast_df = volume.forecast_change_volume(
        spark, shop.write_data_dir(tmp_path, {"order_log": history})
    )
    assert_same_rows(
        history_only_forecast_df, [{**row, "actual": 0} for row in forecast]
    )


def test_cancellation_labels_and_scores(spark, data_dir):
    changes = sorted(deduplicate_changes(data_dir), key=lambda row: row["lsn"])
    order_times, cancelled_ids = {}, set()
    for change in changes:
        if change["op"] == "c":
            order_times.setdefault(change["id"], change["commit_ts"])
        elif (
            change["op"] == "d"
            and change["id"] in order_times
            and change["commit_ts"] <= order_times[change["id"]] + 7 * DAY
        ):
            cancelled_ids.add(change["id"])
    scored_ids = [
        key
        for key, placed_at in order_times.items()
        if learning.SCORE_FROM <= placed_at < learning.SCORE_UNTIL
    ]
    predictions = collect_rows(learning.predict_order_cancellation(spark, data_dir))
    assert all(0 <= row.pop("score") <= 1 for row in predictions)
    assert_same_rows(
        predictions,
        [{"order_id": key, "cancelled": key in cancelled_ids} for key in scored_ids],
    )


def test_cancellation_auc_on_held_out_orders(spark, large_dir):
    predictions = collect_rows(learning.predict_order_cancellation(spark, large_dir))
    negative_scores, positive_scores = (
        np.array([row["score"] for row in predictions if row["cancelled"] == label])
        for label in (False, True)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.66


def test_segments_cover_all_buyers_and_match_for_identical_features(spark, data_dir):
    segments_df = learning.segment_customers(spark, data_dir)
    feature_cols = ["order_count", "distinct_products", "spend"]
    buyers_df = (
        reports.customer_order_summary(spark, data_dir)
        .where("order_count > 0")
        .select("customer_id", *feature_cols)
    )
    assert_same_rows(
        segments_df.drop("segment"),
        [{**row, "spend": max(row["spend"], 0)} for row in collect_rows(buyers_df)],
    )
    assert (
        segments_df.select(*feature_cols, "segment").distinct().count()
        == segments_df.select(*feature_cols).distinct().count()
    )
    assert {row.segment for row in segments_df.collect()} <= set(range(5))


@pytest.mark.parametrize("size", ["given", "large"])
def test_segments_have_low_within_cluster_variance(spark, request, size):
    segments_pdf = learning.segment_customers(
        spark, request.getfixturevalue(f"{size}_dir")
    ).toPandas()
    features = np.log1p(
        segments_pdf[["order_count", "distinct_products", "spend"]].astype(float)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segments_pdf["segment"]).transform("mean")
    assert set(segments_pdf["segment"]) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.22 * (features**2).sum().sum()


def split_purchases_at_cutoff(data_dir):
    """Return each customer's purchased products before the scoring cutoff, and at or after it."""
    train_purchases = defaultdict(set)
    test_purchases = defaultdict(set)
    for row in stored_rows(data_dir, "order_log"):
        if row["op"] == "c" and None not in (row["customer_id"], row["product_id"]):
            (
                train_purchases
                if row["commit_ts"] < learning.SCORE_FROM
                else test_purchases
            )[row["customer_id"]].add(row["product_id"])
    return train_purchases, test_purchases


def collect_recommendations(spark, data_dir):
    recommendations = defaultdict(list)
    for row in learning.recommend_products(spark, data_dir).orderBy("place").collect():
        recommendations[row.customer_id].append(row)
    return recommendations


def test_recommends_up_to_ten_unpurchased_products_per_buyer(spark, data_dir):
    train_purchases, _ = split_purchases_at_cutoff(data_dir)
    catalogue = set().union(*train_purchases.values())
    recommendations = collect_recommendations(spark, data_dir)
    assert recommendations.keys() <= train_purchases.keys()
    for customer, products in train_purchases.items():
        rows, candidates = recommendations[customer], catalogue - products
        assert [row.place for row in rows] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({row.product_id for row in rows} & candidates) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


@pytest.mark.parametrize("size", ["given", "large"])
def test_recommendations_beat_popularity_baseline_on_held_out_purchases(
    spark, request, size
):
    data_dir = request.getfixturevalue(f"{size}_dir")
    (train_purchases, test_purchases), recommendations = split_purchases_at_cutoff(
        data_dir
    ), collect_recommendations(spark, data_dir)
    buyer_counts = Counter(
        product for products in train_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, products in train_purchases.items():
        hits += not test_purchases[customer].isdisjoint(
            row.product_id for row in recommendations[customer]
        )
        baseline_hits += not test_purchases[customer].isdisjoint(
            [item for item in best_sellers if item not in products][:10]
        )
    assert hits >= 1.1 * baseline_hits
