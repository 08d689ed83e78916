"""Tests for lake file jobs, checked against reading each file directly. Corrupt files are synthetic test data."""

import io
import os
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from operator import itemgetter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rowtide.functions.parquet_files import read_files
from rowtide.functions.times import instant
from rowtide.model import LOCAL_ZONE, TOPICS
from rowtide.operators import lake_files, landed
from rowtide.plans.lake import files
from rowtide.session import default_settings
from rowtide.sources.dataset import read_table
from rowtide.sources.lake import DailyTable, Lake, list_objects
from tests.support import shop
from tests.support.tables import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    stored_rows,
)

CUSTOMERS, PRODUCTS, ORDERS = TOPICS


def read_data_files(data_dir, *topics):
    """Return the data files, newest first, each with its ``rows`` (None if the file is unreadable)."""
    data_files = []
    for file in stored_rows(data_dir, "lake_objects"):
        parts = file["object_key"].split("/")
        is_data = (
            len(parts) > 2 and parts[0] == "output" and parts[-1].endswith(".parquet")
        )
        if (
            is_data
            and not any(part.startswith("_") for part in parts)
            and (parts[1] in topics or not topics)
        ):
            try:
                rows = pq.read_table(
                    io.BytesIO(file["file_bytes"]), coerce_int96_timestamp_unit="us"
                ).to_pylist()
            except pa.ArrowInvalid:
                rows = None
            for row_no, row in enumerate(rows or []):
                ingestion_ts = row["ingestion_ts"].replace(tzinfo=UTC)
                row |= {
                    "object_key": file["object_key"],
                    "row_no": row_no,
                    "ingestion_ts": ingestion_ts,
                }
            data_files.append({**file, "topic": parts[1], "rows": rows})
    return sorted(
        data_files,
        key=lambda file: (-file["last_modified"].timestamp(), file["object_key"]),
    )


def read_all_rows(data_dir, topic):
    return [
        row for file in read_data_files(data_dir, topic) for row in file["rows"] or []
    ]


def read_latest_file_rows(data_dir, topic):
    return next(
        (file["rows"] for file in read_data_files(data_dir, topic) if file["rows"]), []
    )


def read_skipped_file_keys(spark, output_dir):
    return {
        row.object_key
        for row in spark.read.parquet(f"{output_dir}/passed_over").collect()
    }


def test_lake_file_health(spark, data_dir):
    expected = []
    for file in read_data_files(data_dir):
        rows = file["rows"]
        ids = [row["id"] for row in rows or [] if row["id"] is not None]
        readable_health = {
            "status": "ok" if rows else "empty",
            "row_count": len(rows or []),
        }
        health = {"status": "unreadable"} if rows is None else readable_health
        id_range = {"min_id": min(ids, default=None), "max_id": max(ids, default=None)}
        expected.append(
            {
                "object_key": file["object_key"],
                "topic": file["topic"],
                **health,
                **id_range,
            }
        )
    assert_same_rows(files.lake_file_health(spark, data_dir), expected)


def test_scan_readable_files(spark, data_dir, tmp_path):
    assert_same_rows(
        files.scan_readable_files(spark, data_dir, str(tmp_path)),
        read_all_rows(data_dir, CUSTOMERS),
    )
    assert read_skipped_file_keys(spark, tmp_path) == {
        file["object_key"]
        for file in read_data_files(data_dir, CUSTOMERS)
        if not file["rows"]
    }


def test_preview_latest_lake_file(spark, data_dir):
    assert_same_rows(
        files.preview_latest_lake_file(spark, data_dir),
        read_latest_file_rows(data_dir, ORDERS)[:5],
    )


def test_latest_nonempty_files(spark, data_dir):
    expected = [
        {"topic": topic, **row}
        for topic in TOPICS
        for row in read_latest_file_rows(data_dir, topic)
    ]
    assert_same_rows(files.latest_nonempty_files(spark, data_dir), expected)


@pytest.mark.parametrize(("useless", "usable"), [(3, 2), (40, 2), (40, 0)])
def test_preview_skips_any_number_of_empty_or_corrupt_files(
    spark, tmp_path, useless, usable
):
    schema = files.LAKE_SCHEMAS["orders"]
    valid_bytes = shop.parquet_bytes([{"id": i} for i in range(7)], schema)
    corrupt_page_bytes = valid_bytes[:4] + b"\xff" * 40 + valid_bytes[44:]
    contents = ([shop.parquet_bytes([], schema), b"", corrupt_page_bytes] * useless)[
        :useless
    ] + [valid_bytes, b"junk"] * usable
    objects = [
        {
            "object_key": f"output/{ORDERS}/{age:03}.parquet",
            "last_modified": datetime(2025, 6, 1, tzinfo=UTC)
            - timedelta(seconds=age // 2),
            "file_bytes": content,
        }
        for age, content in enumerate(contents)
    ]
    data_dir = shop.write_data_dir(tmp_path / "data", {"lake_objects": objects})
    preview_df = files.preview_latest_lake_file(spark, data_dir, str(tmp_path))
    keys = [file["object_key"] for file in objects]
    assert_same_rows(
        preview_df,
        [
            {"object_key": keys[useless], "row_no": n, "id": n}
            for n in range(5 if usable else 0)
        ],
    )
    assert read_skipped_file_keys(spark, tmp_path) == set(keys[:useless])


def test_row_numbers_are_preserved_when_file_spans_batches(spark, tmp_path):
    row_counts = {"a": 3, "b": 150_000, "c": 2}
    objects = [
        {
            "object_key": f"output/{ORDERS}/{name}.parquet",
            "last_modified": datetime(2025, 6, 1, tzinfo=UTC),
            "file_bytes": shop.parquet_bytes(
                [{"id": i} for i in range(row_count)], "id int"
            ),
        }
        for name, row_count in row_counts.items()
    ]
    df = files.scan_readable_files(
        spark, shop.write_data_dir(tmp_path, {"lake_objects": objects}), table="orders"
    )
    counts_df = (
        df.filter("id = row_no").groupBy("object_key").count().orderBy("object_key")
    )
    assert [row["count"] for row in counts_df.collect()] == list(row_counts.values())


def test_files_with_type_mismatch_or_corrupt_last_row_group_are_skipped_and_reported(
    spark, tmp_path
):
    large_file_bytes = shop.parquet_bytes(
        [{"id": i} for i in range(200_000)], "id bigint", row_group_size=70_000
    )
    last_group_offset = (
        pq.read_metadata(io.BytesIO(large_file_bytes))
        .row_group(2)
        .column(0)
        .dictionary_page_offset
    )
    contents = {
        "good": shop.parquet_bytes([{"id": 7}], "id int"),
        "mistyped": shop.parquet_bytes([{"id": "seven"}], "id string"),
        "other": shop.parquet_bytes([{"colour": "red"}], "colour string"),
        "unreadable": large_file_bytes[:last_group_offset]
        + b"\xff" * 40
        + large_file_bytes[last_group_offset + 40 :],
    }
    last_modified = datetime(2025, 6, 1, tzinfo=UTC)
    objects = [
        {
            "object_key": f"output/{CUSTOMERS}/{name}.parquet",
            "last_modified": last_modified,
            "file_bytes": content,
        }
        for name, content in contents.items()
    ]
    data_dir = shop.write_data_dir(tmp_path / "data", {"lake_objects": objects})
    assert_same_rows(
        files.scan_readable_files(spark, data_dir, str(tmp_path)).select("id"),
        [{"id": 7}, {}],
    )
    report = (
        spark.read.parquet(str(tmp_path / "passed_over"))
        .select("object_key", "status")
        .collect()
    )
    assert sorted(report) == [
        (f"output/{CUSTOMERS}/{name}.parquet", name)
        for name in ("mistyped", "unreadable")
    ]


def test_read_files_respects_row_limit():
    content = shop.parquet_bytes(
        [{"id": i} for i in range(100)], "id bigint", row_group_size=3
    )
    file_batch = pa.record_batch({"object_key": ["a"], "file_bytes": [content]})
    batches = read_files([file_batch], shop.arrow_schema("id bigint"), limit=5)
    assert pa.Table.from_batches(batches)["id"].to_pylist() == [0, 1, 2, 3, 4]


def test_ingestion_audit(spark, data_dir):
    batches = defaultdict(list)
    for topic in TOPICS:
        for row in read_all_rows(data_dir, topic):
            batches[topic, row["ingestion_ts"]].append(row)
    expected = [
        {
            "topic": topic,
            "ingestion_ts": ingestion_ts,
            "landed_rows": len(rows),
            "empty_rows": sum(row["id"] is None for row in rows),
            "distinct_ids": len({row["id"] for row in rows} - {None}),
            "file_count": len({row["object_key"] for row in rows}),
        }
        for (topic, ingestion_ts), rows in batches.items()
    ]
    assert_same_rows(files.ingestion_audit(spark, data_dir), expected)


def test_checkpoint_offsets_are_tracked_per_partition_and_skip_other_files(
    spark, tmp_path
):
    contents = {
        "t/offsets/2": b'v1\n{"batchWatermarkMs": 0}\n{"t": {"0": 10, "1": 4}}',
        "t/offsets/9": b'v1\n{"t": {"0": 25}}\n',
        "t/offsets/10": b'v1\n{"t": {"0": 5, "1": 4, "junk": 1, "2": null}}',
        "t/offsets/11": b'v1\n{"t": {"0": 9',
        "t/offsets/12": b'v1\n{"logOffset": 3}',
        "t/offsets/13": b"\xff",
        "t/offsets/.13.crc": b'{"t": {"0": 1}}',
        "t/commits/2": b'{"t": {"0": 1}}',
        "u/offsets/0": b'v1\n{"t": {"0": 1}, "u": {"0": 7}}',
    }
    last_modified = datetime(2025, 6, 1, tzinfo=UTC)
    objects = [
        {
            "object_key": f"checkpoints/{key}",
            "last_modified": last_modified,
            "file_bytes": content,
        }
        for key, content in contents.items()
    ]
    result_df = files.checkpoint_offsets(
        spark, shop.write_data_dir(tmp_path, {"lake_objects": objects})
    )
    assert sorted(result_df.drop("planned_ts").collect()) == [
        ("t", 0, 2, 10, None, None),
        ("t", 0, 9, 25, 2, 15),
        ("t", 0, 10, 5, 9, -20),
        ("t", 1, 2, 4, None, None),
        ("t", 1, 10, 4, 2, 0),
        ("u", 0, 0, 7, None, None),
    ]


def test_checkpoint_offsets_include_every_batch(spark, data_dir):
    offset_files = [
        file
        for file in stored_rows(data_dir, "lake_objects")
        if "/offsets/" in file["object_key"]
    ]
    assert files.checkpoint_offsets(spark, data_dir).select(
        "topic", "batch_id"
    ).distinct().count() == len(offset_files)


def test_latest_file_lookup_on_disk_does_not_open_older_files(spark, tmp_path):
    """Only the oldest 970 files exceed ``binaryFile.maxLength``, so reading one fails. The newest 20 are empty."""
    table_dir = tmp_path / "output" / ORDERS
    table_dir.mkdir(parents=True)
    for mtime in range(1020):
        file = table_dir / f"{mtime:04}.parquet"
        rows = [{"id": mtime}] * (mtime < 1000)
        file.write_bytes(
            shop.parquet_bytes(rows, "id bigint") if mtime >= 970 else bytes(6000)
        )
        os.utime(file, (mtime, mtime))
    with default_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "5000"}):
        listing_df = lake_files.filter_data_files(
            list_objects(spark, Lake(str(tmp_path)), ORDERS)
        )
        latest_files_df = lake_files.latest_nonempty_files(listing_df).files
        assert [
            row.id for row in lake_files.preview(latest_files_df, "id bigint").collect()
        ] == [999]


def test_lake_sales_report(spark, data_dir):
    def get_latest_rows_by_id(topic):
        rows = sorted(
            read_all_rows(data_dir, topic),
            key=itemgetter("ingestion_ts", "object_key", "row_no"),
        )
        return {row["id"]: row for row in rows if row["id"] is not None}

    customers, products, orders = map(get_latest_rows_by_id, TOPICS)
    expected = []
    for product_id, product in products.items():
        product_orders = [
            order for order in orders.values() if order["product_id"] == product_id
        ]
        units = sum(order["quantity"] or 0 for order in product_orders)
        price = product["price"]
        metrics = {
            "order_count": len(product_orders),
            "buyers": len(
                {order["customer_id"] for order in product_orders} & customers.keys()
            ),
            "units": units,
            "revenue": None if price is None else units * price,
        }
        expected.append(
            {
                "product_id": product_id,
                "name": product["name"],
                "price": price,
                **metrics,
            }
        )
    assert_same_rows(files.lake_sales_report(spark, data_dir), expected)
    assert spark.sql("SELECT count(*) FROM landed_orders").first()[0] == len(
        read_all_rows(data_dir, ORDERS)
    )


def test_compaction_preserves_all_rows_and_is_repeatable(spark, data_dir, tmp_path):
    expected = [
        {**row, "object_key": None, "row_no": None}
        for row in read_all_rows(data_dir, ORDERS)
    ]
    compacted_df = files.compact_lake_files(spark, data_dir, str(tmp_path))
    assert_same_rows(compacted_df, expected)
    assert len(compacted_df.inputFiles()) == 1

    compacted_files_df = lake_files.filter_data_files(
        list_objects(spark, Lake(str(tmp_path)), ORDERS)
    )
    recompacted = lake_files.compact_files(
        compacted_files_df, files.LAKE_SCHEMAS["orders"], str(tmp_path / "again"), 2**27
    )
    assert_same_rows(recompacted.rows, expected)


def test_compaction_respects_target_file_size(spark, given_dir):
    total_bytes = sum(
        len(file["file_bytes"])
        for file in read_data_files(given_dir, ORDERS)
        if file["rows"]
    )
    assert (
        4
        <= len(
            files.compact_lake_files(
                spark, given_dir, target_bytes=total_bytes // 4 + 1
            ).inputFiles()
        )
        <= 6
    )


def test_large_date_partition_is_written_by_multiple_tasks_and_small_by_one(
    spark, tmp_path
):
    df = spark.range(30_000).selectExpr(
        "id", "timestamp_seconds(if(id < 100, 0, 86400)) AS ingestion_ts"
    )
    table = DailyTable(spark, str(tmp_path), df.schema)
    table.write(df)
    small_partition_files, large_partition_files = (
        list(tmp_path.glob(f"ingestion_date=1970-01-0{day}/*.parquet"))
        for day in (1, 2)
    )
    assert len(small_partition_files) == 1 and len(large_partition_files) > 4


def test_daily_table_overwrites_only_written_partitions_and_prunes_on_read(
    spark, odd_dir, tmp_path
):
    orders_df = read_table(spark, odd_dir, "lake_orders")
    table = DailyTable(spark, str(tmp_path), orders_df.schema)
    table.write(orders_df)
    start = instant("2024-10-27", LOCAL_ZONE)
    end = instant("2024-10-28", LOCAL_ZONE)
    dst_end_day_df = landed.ingested_between(orders_df, start, end)
    corrected_df = dst_end_day_df.filter(F.isnotnull("id"))
    table.write(corrected_df)

    assert_same_rows(
        table.read().drop("ingestion_date"),
        collect_rows(orders_df.exceptAll(dst_end_day_df).union(corrected_df)),
    )
    period_df = table.read_between(start, end)
    assert_same_rows(
        period_df,
        [
            {**row, "ingestion_date": date(2024, 10, 27)}
            for row in collect_rows(corrected_df)
        ],
    )
    assert "PartitionFilters: [isnotnull(ingestion_date" in get_physical_plan(period_df)
    assert_same_rows(spark.read.parquet(str(tmp_path)), collect_rows(table.read()))
    for file in tmp_path.glob("ingestion_date=*/*.parquet"):
        if file.parent.name != "ingestion_date=2024-10-27":
            file.write_text("not Parquet")
    assert table.read_between(start, end).count() == corrected_df.count()
