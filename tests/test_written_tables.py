"""Tests for job output tables, read back without rowtide's readers. All names and email addresses are fictitious."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from rowtide.model import TABLES
from rowtide.plans.catalog import jobs
from tests.support import shop
from tests.support.messages import position
from tests.support.tables import assert_same_rows, collect_rows, stored_rows


def written(table_dir):
    return pq.read_table(table_dir).to_pylist()


@pytest.fixture
def submitted(tmp_path):
    pending = [
        {"table_name": "customers", "name": "Bo", "email": "bo@example.com"},
        {"table_name": "customers", "name": "Twin", "email": "al@example.com"},
        {"table_name": "products", "name": "Pen", "price_text": " 1.005"},
        {"table_name": "products", "name": "Ink", "price_text": "1,5"},
        {
            "table_name": "orders",
            "customer_id": 5,
            "product_id": 1,
            "quantity_text": "+2",
        },
        {
            "table_name": "orders",
            "customer_id": 4,
            "product_id": 2,
            "quantity_text": "1",
        },
        {"table_name": "returns", "quantity_text": "3 pcs"},
    ]
    pending = [row | {"seq": seq} for seq, row in enumerate(pending)]
    existing = [{"id": 4, "name": "Al", "email": "al@example.com"}]
    return (
        shop.write_data_dir(
            tmp_path / "data", {"pending_inserts": pending, "db_customers": existing}
        ),
        pending,
    )


def test_load_writes_source_tables_and_quarantines_rejected_rows(
    spark, submitted, tmp_path
):
    data_dir, pending = submitted
    jobs()["load_source_tables"](spark, data_dir, str(tmp_path))
    customers = [
        {"id": 4, "name": "Al", "email": "al@example.com"},
        {"id": 5, "name": "Bo", "email": "bo@example.com"},
    ]
    assert_same_rows(written(tmp_path / "customers"), customers)
    assert written(tmp_path / "products") == [
        {"id": 1, "name": "Pen", "price": Decimal("1.01")}
    ]
    assert written(tmp_path / "orders") == [
        {"id": 1, "customer_id": 5, "product_id": 1, "quantity": 2}
    ]
    reasons = {1: "duplicate_email", 3: "bad_value", 5: "orphan", 6: "unknown_table"}
    rejected_rows = (
        pq.read_table(tmp_path / "refused")
        .drop_columns(["price", "quantity", "violations"])
        .to_pylist()
    )
    assert_same_rows(
        rejected_rows,
        [pending[seq] | {"outcome": reason} for seq, reason in reasons.items()],
    )


def test_conform_types_casts_valid_rows_and_preserves_raw_invalid_rows(
    spark, submitted, tmp_path
):
    data_dir, pending = submitted
    jobs()["conform_types"](spark, data_dir, str(tmp_path))
    invalid_rows = [
        pending[3] | {"violations": "price"},
        pending[6] | {"violations": "quantity"},
    ]
    assert_same_rows(written(tmp_path / "unfit"), invalid_rows)
    typed_values = {
        row["seq"]: row["price"] or row["quantity"]
        for row in written(tmp_path / "fitting")
    }
    assert typed_values == {0: None, 1: None, 2: Decimal("1.01"), 4: 2, 5: 1}


def test_archive_compaction_leaves_retained_messages_unchanged(
    spark, odd_dir, tmp_path
):
    out_dir = str(tmp_path / "archive")
    retained_positions = [
        position(row, "topic")
        for row in collect_rows(
            jobs()["compact_message_archive"](spark, odd_dir, out_dir)
        )
    ]
    expected = [
        message
        for message in stored_rows(odd_dir, "topic_messages")
        if position(message, "topic") in retained_positions
    ]
    assert_same_rows(spark.read.parquet(out_dir), expected)


def test_pii_erasure_preserves_other_data_and_is_idempotent(spark, odd_dir, tmp_path):
    erase = jobs()["erase_deleted_customers"]
    first_dir = tmp_path / "first"
    second_dir = tmp_path / "second"
    erase(spark, odd_dir, str(first_dir))
    erase(spark, str(first_dir), str(second_dir))
    actual = stored_rows(str(first_dir), "customer_log")
    redactions = {
        row["seq"]: {"name": None, "email": None, "erased": True}
        for row in actual
        if row["erased"]
    }
    expected = [
        row | redactions.get(row["seq"], {"erased": False})
        for row in stored_rows(odd_dir, "customer_log")
    ]
    assert redactions
    assert_same_rows(actual, expected)
    assert_same_rows(stored_rows(str(second_dir), "customer_log"), expected)


@pytest.mark.parametrize("name", ["customer_history", "insert_customers_if_absent"])
def test_customer_job_is_idempotent(spark, odd_dir, tmp_path, name):
    expected = collect_rows(jobs()[name](spark, odd_dir, str(tmp_path)))
    jobs()[name](spark, odd_dir, str(tmp_path))
    assert_same_rows(written(tmp_path / "customers"), expected)


def test_apply_truncates_writes_current_versions_to_replica_and_is_idempotent(
    spark, given_dir, tmp_path
):
    history = collect_rows(jobs()["apply_truncates"](spark, given_dir, str(tmp_path)))
    jobs()["apply_truncates"](spark, given_dir, str(tmp_path))
    assert_same_rows(written(tmp_path / "history"), history)
    assert_same_rows(
        written(tmp_path / "replica"), [row for row in history if not row["ended_by"]]
    )


def test_replaying_captured_changes_on_old_snapshot_yields_new_snapshot(
    spark, odd_dir, tmp_path
):
    jobs()["capture_customer_changes"](spark, odd_dir, str(tmp_path))
    state = {row["id"]: row for row in stored_rows(odd_dir, "db_customers_old")}
    for event in written(tmp_path / "events"):
        assert event["before"] == state.get(event["id"])
        assert event["op"] == (
            "c" if not event["before"] else "u" if event["after"] else "d"
        )
        state[event["id"]] = event["after"]
    assert_same_rows(filter(None, state.values()), stored_rows(odd_dir, "db_customers"))


def test_sample_writes_complete_source_rows(spark, given_dir, tmp_path):
    sampled_keys = set(
        jobs()["sample_customers_with_orders"](
            spark, given_dir, str(tmp_path)
        ).collect()
    )
    for table in TABLES:
        expected = [
            row
            for row in stored_rows(given_dir, f"db_{table}")
            if (table, row["id"]) in sampled_keys
        ]
        assert_same_rows(written(tmp_path / table), expected)
