"""CLI tests, from ingestion to querying the lake."""

import json
import os
import re
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import rowtide
from rowtide import cli
from rowtide.model import topic_name
from rowtide.sources.lake import Lake, scan_lake
from rowtide.sources.messages import Archive
from rowtide.sources.registry import read_registry
from rowtide.streaming.replica import replicate_topics
from tests.support import shop
from tests.support.messages import (
    read_decoded_messages,
    load_frame_codec,
    position,
    replica_rows,
)
from tests.support.tables import assert_same_rows, collect_rows, stored_rows

PRODUCTS_TOPIC = topic_name("products")


@pytest.fixture
def run(spark, capsys):
    """Run a CLI command in the test Spark session and return its stdout."""

    def run_command(*args):
        options = cli.build_parser().parse_args([str(arg) for arg in args])
        options.action(spark, options)
        return capsys.readouterr().out

    return run_command


def source_args(data_dir):
    return (
        "--source",
        f"{data_dir}/topic_messages.parquet",
        "--registry",
        f"{data_dir}/schema_versions.parquet",
    )


@pytest.fixture
def products(given_dir):
    return *source_args(given_dir), "--tables", "products"


@pytest.mark.parametrize("mode", ["append", "feed", "quarantine", "backfill"])
def test_ingest_then_preview(run, products, tmp_path, caplog, mode):
    lake = tmp_path / "a lake"
    assert "no readable file" in run("preview", "--lake", lake, "--table", "products")
    run("ingest", *products, "--lake", lake, "--mode", mode)
    (lake / "output" / PRODUCTS_TOPIC / "made-up-junk.parquet").write_text(
        "not Parquet"
    )
    output = run("preview", "--lake", lake, "--table", "products")
    assert (
        "|price" in output
        and sum(line.startswith("|") for line in output.splitlines()) == 6
    )
    assert "made-up-junk.parquet" in caplog.text


def test_backfill_rejects_table_written_by_stream(run, products, tmp_path):
    run("ingest", *products, "--lake", tmp_path)
    with pytest.raises(ValueError, match="written by a stream"):
        run("ingest", *products, "--lake", tmp_path, "--mode", "backfill")


def test_ingest_in_orc_format(spark, run, products, given_dir, tmp_path):
    run("ingest", *products, "--lake", tmp_path, "--format", "orc")
    assert scan_lake(spark, Lake(str(tmp_path), "orc"), PRODUCTS_TOPIC).count() == len(
        read_decoded_messages(given_dir, [PRODUCTS_TOPIC])
    )


def test_sql_queries_ingested_tables(run, products, given_dir, tmp_path):
    run("ingest", *products, "--lake", tmp_path)
    output = run(
        "sql",
        "--lake",
        tmp_path,
        "--tables",
        "orders,products",
        "SELECT count(*) AS n FROM products",
    )
    assert f"|{len(read_decoded_messages(given_dir, [PRODUCTS_TOPIC]))}|" in output


def test_health_reports_orphan_files_and_compaction_copies_only_committed_rows(
    spark, run, products, tmp_path
):
    lake = Lake(str(tmp_path / "lake"))
    compacted_lake = Lake(str(tmp_path / "copy"))
    run("ingest", *products, "--lake", lake.root)
    table_dir = Path(lake.table(PRODUCTS_TOPIC))
    (table_dir / "made-up-uncommitted.parquet").write_bytes(
        next(table_dir.glob("part-*")).read_bytes()
    )
    (table_dir / "made-up-junk.parquet").write_text("not Parquet")
    assert dict(
        re.findall(
            r"\|(\w+) *\|(\d+) *\|[^|]*\|output", run("health", "--lake", lake.root)
        )
    ) == {
        "ok": "2",
        "unreadable": "1",
    }
    run("compact", "--lake", lake.root, "--out", compacted_lake.root)
    assert_same_rows(
        scan_lake(spark, compacted_lake, PRODUCTS_TOPIC),
        collect_rows(scan_lake(spark, lake, PRODUCTS_TOPIC)),
    )


def test_watch_delivers_every_message(spark, run, small_dir, tmp_path):
    expected = [
        position(message, "topic")
        for message in read_decoded_messages(small_dir, tombstones=True)
    ]
    printed_messages = [
        json.loads(line)
        for line in run("watch", *source_args(small_dir)).split("\n")[:-1]
    ]
    assert_same_rows(
        [position(message, "topic") for message in printed_messages], expected
    )
    assert {"key_json", "envelope_json"} <= printed_messages[0].keys()
    run("watch", *source_args(small_dir), "--out", tmp_path)
    assert_same_rows(spark.read.parquet(str(tmp_path / "messages")), printed_messages)


@pytest.mark.parametrize("first", cli.INGEST_MODES)
def test_switching_mode_on_same_lake_ingests_all_rows_or_is_rejected(
    spark, run, small_dir, tmp_path, first
):
    messages = read_decoded_messages(small_dir, [PRODUCTS_TOPIC])
    lake = tmp_path / "lake"
    source_dir = tmp_path / "inbox"
    args = (
        "ingest",
        *source_args(small_dir),
        "--source",
        source_dir,
        "--tables",
        "products",
        "--lake",
        lake,
    )
    shop.write_table(
        source_dir / "0.parquet", "topic_messages", messages[: len(messages) // 2]
    )
    run(*args, "--mode", first)
    shop.write_table(
        source_dir / "1.parquet", "topic_messages", messages[len(messages) // 2 :]
    )

    allowed_modes = {
        "backfill": ["backfill", "continuous"],
        "replica": ["quarantine"],
    }.get(first, [first])
    for second in (
        set(cli.INGEST_MODES) - {*allowed_modes, "replica"}
        if first != "replica"
        else []
    ):
        paths_before = set(lake.rglob("*"))
        with pytest.raises(ValueError, match="another lake"):
            run(*args, "--mode", second)
        assert set(lake.rglob("*")) == paths_before
    for second in allowed_modes:
        run(*args, "--mode", second)
        required_field = {"feed": "value", "quarantine": "after"}.get(second, "topic")
        assert pq.read_table(lake / "output" / PRODUCTS_TOPIC).num_rows == sum(
            bool(message[required_field]) for message in messages
        )
    replicas = replicate_topics(
        spark,
        Archive(str(source_dir)),
        read_registry(spark, small_dir),
        Lake(str(lake)),
        [PRODUCTS_TOPIC],
    )
    assert replicas[PRODUCTS_TOPIC].count() == len(replica_rows(messages))


def test_sql_reads_column_widened_between_runs(run, given_dir, tmp_path):
    versions = stored_rows(given_dir, "schema_versions")
    messages = read_decoded_messages(given_dir, [topic_name("reviews")])
    first_schema_id = (
        load_frame_codec(given_dir)
        .ids(f"{topic_name('reviews')}-value")[0]
        .to_bytes(4, "big")
    )
    for batch_index, registered_versions in enumerate(
        [[version for version in versions if version["version_no"] == 1], versions]
    ):
        batch = [
            message
            for message in messages
            if (message["msg_value"][1:5] != first_schema_id) == batch_index
        ]
        shop.write_table(
            tmp_path / "topic_messages.parquet" / f"{batch_index}.parquet",
            "topic_messages",
            batch,
        )
        shop.write_table(
            tmp_path / "schema_versions.parquet", "schema_versions", registered_versions
        )
        run(
            "ingest",
            *source_args(tmp_path),
            "--tables",
            "reviews",
            "--lake",
            tmp_path / "lake",
        )
    output = run(
        "sql",
        "--lake",
        tmp_path / "lake",
        "--tables",
        "reviews",
        "SELECT count(stars) AS n FROM reviews",
    )
    assert (
        f"|{sum(message['after'].get('stars') is not None for message in messages)}|"
        in output
    )


def test_generate(spark, run, tmp_path):
    run("generate", "--out", tmp_path, "--orders", 12)
    assert [
        spark.read.parquet(str(tmp_path / name)).count()
        for name in ("customers", "orders")
    ] == [5, 12]


def test_run_with_settings(spark, run, given_dir, tmp_path):
    run(
        "run",
        "orders_as_of",
        given_dir,
        "--set",
        "moment=2025-09-01",
        "--result",
        tmp_path / "result",
    )
    assert (
        spark.read.parquet(str(tmp_path / "result")).select("lsn").distinct().count()
        == 1
    )
    with pytest.raises(SystemExit, match="no setting"):
        run("run", "orders_as_of", given_dir, "--set", "colour=red")


def test_tasks_run_without_package_installed_on_workers(given_dir, tmp_path):
    """The subprocess imports the package only through its own ``sys.path``, which its Python workers don't inherit."""
    jobs = [
        "decode_with_latest_schema",
        "lake_file_health",
        "link_customer_accounts",
        "stream_drop_redeliveries",
    ]
    script = (
        f"import sys; sys.path.insert(0, {str(Path(rowtide.__file__).parents[1])!r})\n"
        "from rowtide.cli import main\n"
        f"for job in {jobs}: main(['run', job, {given_dir!r}, '--rows', '1', '--conf', 'spark.ui.enabled=false',"
        " '--conf', 'spark.sql.shuffle.partitions=2'])"
    )
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300
    )
    assert result.stdout.count("only showing top 1 row") == len(jobs), result.stderr
