"""Check the physical plan properties that performance at scale depends on."""

import re

import pytest

from rowtide.functions.times import instant
from rowtide.model import topic_name
from rowtide.operators.capture import Publisher
from rowtide.operators.decoding import change_feed, landed_rows
from rowtide.plans.catalog import jobs
from rowtide.session import default_settings
from rowtide.sources.dataset import read_dumps, read_table
from rowtide.sources.messages import Archive, dataset_archive
from rowtide.sources.registry import read_registry
from tests.support.tables import get_physical_plan

ORDERS_TOPIC = topic_name("orders")


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with default_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


@pytest.mark.parametrize("shape", [landed_rows, change_feed])
def test_ingestion_decodes_once_with_pushdown_and_no_shuffle(spark, given_dir, shape):
    plan = get_physical_plan(
        shape(
            dataset_archive(given_dir).read(spark, [ORDERS_TOPIC]),
            read_registry(spark, given_dir),
            ORDERS_TOPIC,
        )
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan and "msg_key" not in plan
    assert f"EqualTo(topic,{ORDERS_TOPIC})" in plan and "IsNotNull(msg_value)" in plan


def test_inspection_reads_and_decodes_all_topics_in_one_pass(spark, given_dir):
    plan = get_physical_plan(jobs()["inspect_change_messages"](spark, given_dir))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 0)


@pytest.mark.parametrize(
    "name",
    ["net_order_changes", "orders_as_of", "soft_delete_orders", "transaction_summary"],
)
def test_redeliveries_are_deduplicated_without_sort(spark, given_dir, name):
    assert "Sort" not in get_physical_plan(jobs()[name](spark, given_dir))


def test_archive_read_prunes_partitions_by_topic(spark, given_dir, tmp_path):
    archive = Archive(str(tmp_path))
    archive.append(
        dataset_archive(given_dir).read(spark, [ORDERS_TOPIC, topic_name("products")])
    )
    assert re.search(
        rf"PartitionFilters: \[[^]]*{ORDERS_TOPIC}",
        get_physical_plan(archive.read(spark, [ORDERS_TOPIC])),
    )


def test_snapshot_and_change_log_publish_without_python_udfs_or_shuffle(
    spark, given_dir
):
    publisher = Publisher(read_registry(spark, given_dir))
    snapshot_df = publisher.snapshot_messages(
        read_dumps(spark, given_dir), instant("2025-01-01")
    )
    changes_df = publisher.change_messages(
        {"orders": read_table(spark, given_dir, "order_log")}
    )
    assert not re.search(
        "Python|Arrow|Exchange",
        get_physical_plan(snapshot_df) + get_physical_plan(changes_df),
    )


def test_time_range_filter_is_pushed_down(spark, given_dir):
    assert "GreaterThanOrEqual(ingestion_ts" in get_physical_plan(
        jobs()["ingested_between"](spark, given_dir)
    )


def test_top_products_applies_window_group_limit_before_shuffle(spark, given_dir):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_physical_plan(jobs()["top_products_per_week"](spark, given_dir)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "assign_serial_ids",
        "change_sequence_anomalies",
        "customer_column_audit",
        "ingestion_stalls",
        "late_changes",
        "offset_gaps",
        "order_value_at_order_time",
        "restore_before_images",
    ],
)
def test_windows_over_skewed_keys_use_slices(spark, odd_dir, name):
    windows = [
        line
        for line in get_physical_plan(jobs()[name](spark, odd_dir)).splitlines()
        if "- Window " in line
    ]
    assert windows and all("_slice" in window for window in windows)
