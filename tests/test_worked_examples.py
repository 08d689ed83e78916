"""Check job outputs against hand-computed results for a small synthetic shop dataset.

Al orders a pen and ink twice within twenty minutes; the second purchase reaches the change log a week late. Al is then
renamed, and the pen's price and the first order's quantity increase. Finally, one change event is redelivered, and an
order and the customer Bo, who shared Al's email address, are deleted. The insert event for the ink is missing.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rowtide.functions.times import instant
from rowtide.model import TOPICS
from rowtide.plans.catalog import jobs
from rowtide.sources.dataset import SCHEMAS
from tests.support import shop
from tests.support.tables import assert_same_rows

T0, T1, T2, T3 = map(
    instant,
    ["2025-10-06 10:00", "2025-10-06 10:20", "2025-10-14 10:00", "2025-11-03 10:00"],
)
D0, D2, D3 = T0.date(), T2.date(), T3.date()
QUARTER_HOUR = timedelta(minutes=15)

# 02:30 Warsaw time before and after daylight saving time ends, and a later local midnight.
L0, L1, L2 = map(instant, ["2024-10-27 00:30", "2024-10-27 01:30", "2024-11-03 23:00"])
HALF_PAST_TWO = datetime(2024, 10, 27, 2, 30)
TWO = datetime(2024, 10, 27, 2)

MAIL = "al@example.com"
SAME_MAIL = " AL@example.com"
ORDERS = TOPICS[2]
NULL_ORDER_FIELDS = None, None, None

INPUT_TABLES = {
    "customer_log": [
        (1, 10, 1, "c", T0, T0, 1, "Al", MAIL),
        (2, 11, 1, "c", T0, T2, 2, "Bo", SAME_MAIL),
        (3, 30, 4, "u", T2, T2, 1, "Alf", MAIL),
        (4, 40, 5, "d", T3, T3, 2),
    ],
    "product_log": [
        (1, 12, 1, "c", T0, T0, 7, "Pen", Decimal(2)),
        (2, 31, 4, "u", T2, T2, 7, "Pen", Decimal(3)),
        (3, 32, 4, "u", T2, T2, 8, "Ink", Decimal(5)),
    ],
    "order_log": [
        (1, 20, 2, "c", T0, T0, 1, 1, 7, 2),
        (2, 21, 2, "c", T0, T0, 2, 1, 8, 1),
        (3, 33, 4, "u", T2, T2, 1, 1, 7, 4),
        (4, 22, 3, "c", T1, T2, 3, 1, 7, 1),
        (5, 23, 3, "c", T1, T2, 4, 1, 8, 1),
        (6, 20, 2, "c", T0, T3, 1, 1, 7, 2),
        (7, 41, 5, "d", T3, T3, 2),
    ],
    "reload_changes": [
        (1, 1, 1, "c", T0, T0, "customers", 1, "Al"),
        (2, 6, 3, "c", T2, T2, "customers", 1, "Alf"),
        (3, 5, 2, "t", T1, T3, "customers"),
        (4, 2, 1, "c", T0, T3, "customers", 2, "Bo"),
    ],
    "db_customers_old": [(1, "Al", MAIL), (2, "Bo", SAME_MAIL)],
    "db_customers": [(1, "Alf", MAIL), (3, "Cy")],
    "db_products": [(7, "Pen", Decimal(3))],
    "db_orders": [(1, 1, 7, 4), (3, 1, 7, 9), (105, 2, 8, 1)],
    "pending_inserts": [
        (1, "customers", "Di", MAIL),
        (2, "customers", "Ed"),
        (5, "orders", None, None, None, 1, 7, "2"),
        (3, "orders", None, None, None, 9, 7, "x"),
    ],
    "lake_orders": [
        (1, 1, 7, 2, L0),
        (1, 1, 7, 3, L1),
        (1, 1, 7, 4, L1),
        (None, *NULL_ORDER_FIELDS, L2),
    ],
    "lake_objects": [
        ("output/t/a.parquet", T0, b"old"),
        ("output/t/b.parquet", T1, b""),
        ("output/t/_log/c.parquet", T2, b""),
    ],
    "schema_versions": [
        (1, f"{ORDERS}-value", 1, "{}"),
        (4, f"{ORDERS}-value", 2, "{}"),
    ],
    "topic_messages": [
        (b"a", b"\0\0\0\0\1xy", 0, 0, T0, 0, ORDERS),
        (b"a", b"\0\0\0\0\1z", 0, 3, T0, 0, ORDERS),
        (b"b", b"!", 0, 4, T0, 0, ORDERS),
        (b"a", None, 1, 0, T0, 0, ORDERS),
    ],
}

EXPECTED = {
    "apply_truncates": [
        ("customers", 1, 1, "Al", None, None, *NULL_ORDER_FIELDS, T0, T1, "truncate"),
        ("customers", 2, 2, "Bo", None, None, *NULL_ORDER_FIELDS, T0, T1, "truncate"),
        ("customers", 1, 6, "Alf", None, None, *NULL_ORDER_FIELDS, T2),
    ],
    "assign_serial_ids": [(3, 106, 9, 7, "x"), (5, 107, 1, 7, "2")],
    "bad_transaction_impact": [(2, 0, 2), (4, 1, 1), (5, 1, 1)],
    "bind_latest_schema": [
        (ORDERS, "bound", 2, 4, 4),
        *[
            (topic, "skipped", None, None, 0)
            for topic in (*TOPICS[:2], f"{ORDERS}_archive")
        ],
    ],
    "capture_customer_changes": [
        (1, "u", "Al", MAIL, "Alf", MAIL),
        (2, "d", "Bo", SAME_MAIL),
        (3, "c", None, None, "Cy"),
    ],
    "change_sequence_anomalies": [("products", 8, 32, "u", None, "update_of_absent")],
    "check_foreign_keys": [(105, "customer_id", 2), (105, "product_id", 8)],
    "check_primary_key": [(1, "duplicate", 3, 3), (None, "null_key", 1, 1)],
    "check_unique_email": [(MAIL, 1, 1, 1, 1)],
    "checksum_order_replica": [(0, 3, 2, False), (100, 0, 1, False)],
    "compact_message_archive": [(ORDERS, 0, 3, "61", 6, 1), (ORDERS, 0, 4, "62", 1, 0)],
    "customer_column_audit": [(1, 30, "name", "Al", "Alf", 4, T2)],
    "customer_history": [
        (1, 1, "Al", MAIL, T0, T2, False),
        (1, 2, "Alf", MAIL, T2, None, True),
        (2, 1, "Bo", SAME_MAIL, T0, T3, False),
    ],
    "customer_order_summary": [(1, "Alf", 2, 13, 1, 39, 7), (3, "Cy", 0, 0, 0, 0)],
    "daily_table_sizes": [
        *[
            ("customers", D0, 2, 2, 0, 2),
            ("customers", D2, 1, 0, 0, 2),
            ("customers", D3, 1, 0, 1, 1),
        ],
        *[("products", D0, 1, 1, 0, 1), ("products", D2, 2, 1, 0, 2)],
        *[
            ("orders", D0, 4, 4, 0, 4),
            ("orders", D2, 1, 0, 0, 4),
            ("orders", D3, 1, 0, 1, 3),
        ],
    ],
    "erase_deleted_customers": [
        (1, 1, 10, "c", "Al", MAIL, False),
        (2, 2, 11, "c", None, None, True),
        (3, 1, 30, "u", "Alf", MAIL, False),
        (4, 2, 40, "d", None, None, True),
    ],
    "frame_census": [
        (ORDERS, 0, 1, 1, 2, 3, T0, T0),
        (ORDERS, None, None, None, 1, 0, T0, T0),
    ],
    "ingested_between": [
        (*row, HALF_PAST_TWO) for row in INPUT_TABLES["lake_orders"][:3]
    ],
    "ingestion_by_local_hour": [
        (TWO, 120, 1, 1),
        (TWO, 60, 2, 1),
        (datetime(2024, 11, 4), 60, 1, 1),
    ],
    "ingestion_stalls": [(L1, L2, 7 * 86_400 + 21 * 3600 + 1800, 1)],
    "insert_customers_if_absent": [
        (1, None, "Alf", MAIL),
        (3, None, "Cy"),
        (None, 2, "Ed"),
    ],
    "keys_across_partitions": [(ORDERS, "61", 2, 3, 0, 1)],
    "lake_latest_images": [(1, 1, 7, 3, L1, True, 3), (1, 1, 7, 4, L1, True, 3)],
    "late_changes": [
        *[
            ("customers", D0, 1, 0, 0, 0),
            ("customers", D2, 2, 0, 0, 0),
            ("customers", D3, 1, 0, 0, 0),
        ],
        *[("products", D0, 1, 0, 0, 0), ("products", D2, 2, 0, 0, 0)],
        *[
            ("orders", D0, 2, 0, 0, 0),
            ("orders", D2, 3, 0, 0, 2),
            ("orders", D3, 2, 1, 0, 0),
        ],
    ],
    "link_customer_accounts": [(1, 1, 2), (2, 1, 2)],
    "list_data_files": [
        ("output/t/b.parquet", "t", T1, 0, 1),
        ("output/t/a.parquet", "t", T0, 3, 2),
    ],
    "merge_order_changes": [
        (1, 1, 7, 4, 33, "kept"),
        (3, 1, 7, 1, 22, "kept"),
        (4, 1, 8, 1, 23, "kept"),
    ],
    "net_order_changes": [(1, "u", 1, 7, 2, 1, 7, 4)],
    "offset_gaps": [(ORDERS, 0, 1, 2, 2, T0, T0)],
    "order_value_at_order_time": [
        *[(1, 20, T0, 7, 2, 12, 2, 4), (2, 21, T0, 8, 1)],
        *[(3, 22, T1, 7, 1, 12, 2, 2), (4, 23, T1, 8, 1)],
    ],
    "orders_as_of": [
        (1, 1, 7, 4, 33, T2),
        (2, 1, 8, 1, 21, T0),
        (3, 1, 7, 1, 22, T1),
        (4, 1, 8, 1, 23, T1),
    ],
    "orders_before_parents": [(2, 21, "product_id", 8, T2, 8 * 86_400_000)],
    "partition_balance": [(ORDERS, 0, 3, 14, 2, 2, 1.5), (ORDERS, 1, 1, 0, 1, 1, 0.5)],
    "partition_lake_by_day": [
        (date(2024, 10, 27), 3, 0, 9, L0, L1),
        (date(2024, 11, 4), 1, 1, 0, L2, L2),
    ],
    "products_bought_together": [(7, 8, 2, 2, 2, 1.0)],
    "profile_source_columns": [
        *[("customers", "id", 2, 0, 2, 1), ("customers", "name", 2, 0, 2, 1, 3)],
        *[("customers", "email", 2, 1, 1, 1, 14), ("products", "id", 1, 0, 1, 1)],
        *[("products", "name", 1, 0, 1, 1, 3), ("products", "price", 1, 0, 1, 1)],
        *[("orders", "id", 3, 0, 3, 1), ("orders", "customer_id", 3, 0, 2, 2)],
        *[("orders", "product_id", 3, 0, 2, 2), ("orders", "quantity", 3, 0, 3, 1)],
    ],
    "reconcile_order_replica": [
        (3, "different", "quantity", 22, 1, 7, 9),
        (4, "extra", None, 23),
        (105, "missing", None, None, 2, 8, 1),
    ],
    "redelivery_horizon": [("orders", 28, 1, 1, 0)],
    "restore_before_images": [
        (7, 12, "c", None, None, None, "Pen", 2),
        (7, 31, "u", 12, "Pen", 2, "Pen", 3),
        (8, 32, "u", None, None, None, "Ink", 5),
    ],
    "revenue_rollup": [
        ("day", D0, 3, 6, 15, 1),
        ("month", date(2025, 10, 1), 3, 6, 15, 1),
        ("total", None, 3, 6, 15, 1),
    ],
    "signup_cohorts": [(D0, 0, 1, 2, 0.5)],
    "soft_delete_orders": [
        *[(1, 1, 7, 4, False, T0, T2, 2), (2, 1, 8, 1, True, T0, T3, 2)],
        *[(3, 1, 7, 1, False, T1, T1, 1), (4, 1, 8, 1, False, T1, T1, 1)],
    ],
    "stream_change_counts": [
        *[
            ("customers", T0, "c", 2, 2),
            ("customers", T2, "u", 1, 1),
            ("customers", T3, "d", 1, 1),
        ],
        *[("products", T0, "c", 1, 1), ("products", T2, "u", 2, 2)],
        *[
            ("orders", T0, "c", 5, 4),
            ("orders", T2, "u", 1, 1),
            ("orders", T3, "d", 1, 1),
        ],
    ],
    "stream_drop_redeliveries": [
        *[
            (1, 20, 2, "c", T0, 1, 7, 2),
            (2, 21, 2, "c", T0, 1, 8, 1),
            (1, 33, 4, "u", T2, 1, 7, 4),
        ],
        *[
            (3, 22, 3, "c", T1, 1, 7, 1),
            (4, 23, 3, "c", T1, 1, 8, 1),
            (2, 41, 5, "d", T3),
        ],
    ],
    "stream_enrich_orders": [
        *[(1, 1, 1, 7, 2, "Alf", MAIL, "Pen", 3, 6), (2, 2, 1, 8, 1, "Alf", MAIL)],
        *[
            (3, 1, 1, 7, 4, "Alf", MAIL, "Pen", 3, 12),
            (4, 3, 1, 7, 1, "Alf", MAIL, "Pen", 3, 3),
        ],
        *[(5, 4, 1, 8, 1, "Alf", MAIL), (6, 1, 1, 7, 2, "Alf", MAIL, "Pen", 3, 6)],
    ],
    "stream_order_details": [
        (1, 1, 7, 4, "Alf", MAIL, "Pen", 3, 12),
        (3, 1, 7, 1, "Alf", MAIL, "Pen", 3, 3),
        (4, 1, 8, 1, "Alf", MAIL, "Ink", 5, 5),
    ],
    "stream_order_sessions": [(1, T0, T1, 4)],
    "stream_price_history": [(7, 12, 2, T0, T2), (7, 31, 3, T2), (8, 32, 5, T2)],
    "stream_product_totals": [(7, 2, 5), (8, 1, 1)],
    "stream_signup_orders": [
        (1, T0, 1, T0),
        (1, T0, 2, T0),
        (1, T0, 3, T1),
        (1, T0, 4, T1),
    ],
    "stream_topic_throughput": [
        (ORDERS, T0 - step * QUARTER_HOUR, 4, 1, 14, 7) for step in range(4)
    ],
    "stream_upsert_customers": [(1, "Alf", MAIL, 30, T2)],
    "top_products_per_week": [(D0, 1, 7, "Pen", 3, 2), (D0, 2, 8, None, 2, 2)],
    "transaction_replay_groups": [
        (2, 2, 3, 1),
        (4, 2, 3, 2),
        (5, 2, 3, 3),
        (3, 3, 1, 1),
    ],
    "transaction_summary": [
        (1, 2, 1, 0, 0, 10, 12, T0, T2),
        (2, 0, 0, 2, 0, 20, 21, T0, T0),
        (3, 0, 0, 2, 0, 22, 23, T1, T2),
        (4, 1, 2, 1, 0, 30, 33, T2, T2),
        (5, 1, 0, 1, 2, 40, 41, T3, T3),
    ],
    "undo_transaction": [(1, "d", *NULL_ORDER_FIELDS, 1)],
    "update_column_census": [
        ("customers", "name", 1, 1),
        ("products", "price", 1, 1),
        ("orders", "quantity", 1, 1),
    ],
}


def write_example_tables(data_dir, tables):
    """Write the example tables to a data directory. Input and expected rows omit trailing nulls."""
    columns = {name: shop.arrow_schema(SCHEMAS[name]).names for name in tables}
    return shop.write_data_dir(
        data_dir,
        {
            name: [dict(zip(columns[name], row)) for row in tables[name]]
            for name in tables
        },
    )


@pytest.fixture(scope="module")
def tiny_dir(tmp_path_factory):
    return write_example_tables(tmp_path_factory.mktemp("tiny"), INPUT_TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, tiny_dir, name):
    result_df = jobs()[name](spark, tiny_dir)
    assert_same_rows(
        result_df, [dict(zip(result_df.columns, row)) for row in EXPECTED[name]]
    )


def test_spike_detection_requires_one_week_of_history_and_five_changes(spark, tmp_path):
    order_log = [
        (seq, seq, None, "c", ts, ts, seq)
        for seq, ts in enumerate([T0] * 9 + [T2] * 5 + [T3] * 4)
    ]
    spikes_df = jobs()["change_volume_spikes"](
        spark, write_example_tables(tmp_path, {"order_log": order_log})
    )
    assert_same_rows(
        spikes_df,
        [{"table_name": "orders", "hour_start": T2, "changes": 5, "baseline": 0}],
    )
