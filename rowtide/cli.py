"""Change data capture on Spark: snapshot a database, ingest its changes into a lake, and work with the result."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.functions.times import instant
from rowtide.model import DATABASE, DB_SCHEMA, TABLES, topic_name
from rowtide.operators import lake_files
from rowtide.operators.capture import Publisher
from rowtide.operators.decoding import change_feed, landed_rows
from rowtide.operators.samples import generate_tables
from rowtide.operators.topics import inspect_changes
from rowtide.plans.catalog import jobs
from rowtide.session import build_session, storage_settings
from rowtide.sources.database import Database, seed_database, take_snapshot
from rowtide.sources.folders import escape_glob, new_folder
from rowtide.sources.lake import (
    TARGET_FILE_BYTES,
    Lake,
    compact_table,
    has_table,
    list_objects,
    scan_lake,
)
from rowtide.sources.messages import Archive, open_source
from rowtide.sources.registry import open_registry
from rowtide.sources.tables import publish_tables
from rowtide.streaming.ingest import (
    backfill_for_stream,
    caught_up,
    ingest_continuously,
    ingest_tables,
)
from rowtide.streaming.progress import ProgressLog
from rowtide.streaming.quarantine import ingest_with_quarantine
from rowtide.streaming.replica import replicate_topics
from rowtide.streaming.runner import append_to_files, for_each_batch

INGEST_MODES = ("append", "continuous", "quarantine", "feed", "replica", "backfill")
_LOGIN_VARIABLES = {"user": "PGUSER", "password": "PGPASSWORD"}
_URL_HELP = "JDBC URL of the database; the login comes from PGUSER and PGPASSWORD"

_split_csv = partial(str.split, sep=",")

# How a job's setting is read from text, by the setting's declared type.
_SETTING_TYPES: dict[str, Callable[[str], object]] = {
    "str": str,
    "int": int,
    "float": float,
    "datetime": instant,
    "timedelta": lambda text: timedelta(seconds=float(text)),
    "Sequence[str]": _split_csv,
}


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Land change messages in the lake, going on from where the last run stopped."""
    source = open_source(options.source, dict(options.broker_option))
    topics = _get_topic_names(options)
    lake = Lake(options.lake, options.format)
    interval = options.interval
    load_registry = partial(open_registry, spark, options.registry)
    progress = ProgressLog(spark, lake.progress())
    match options.mode:
        case "append":
            ingest_tables(
                spark,
                source,
                load_registry(topics),
                lake,
                topics,
                interval=interval,
                progress=progress,
            )
        case "feed":
            ingest_tables(
                spark,
                source,
                load_registry(topics),
                lake,
                topics,
                change_feed,
                interval,
                progress,
            )
        case "continuous" if interval:
            ingest_continuously(
                spark, source, load_registry, lake, topics, interval, progress=progress
            )
        case "continuous":
            ingest_continuously(
                spark,
                source,
                load_registry,
                lake,
                topics,
                "0 seconds",
                caught_up,
                progress,
            )
        case _ if lake.format != "parquet":
            raise SystemExit(f"mode {options.mode} writes Parquet only")
        case "quarantine":
            ingest_with_quarantine(
                spark, source, load_registry(topics), lake, topics, interval=interval
            )
        case "replica":
            replicate_topics(
                spark, source, load_registry(topics), lake, topics, interval
            )
        case "backfill":
            shape = partial(landed_rows, clock=F.col("msg_ts"))
            backfill_for_stream(
                spark, source, load_registry(topics), lake, topics, shape
            )


def watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the topic, key and envelope of every change message from the earliest on: as JSON lines, or in a table."""
    topics = _get_topic_names(options)
    messages = open_source(options.source, dict(options.broker_option)).stream(
        spark, topics
    )
    decoded = inspect_changes(
        messages, open_registry(spark, options.registry, topics), topics
    )

    def show(batch: DataFrame, _: int) -> None:
        for (line,) in (
            batch.select(F.to_json(F.struct("*"))).hint("rebalance").toLocalIterator()
        ):
            print(line)

    if options.out:
        query = append_to_files(
            decoded,
            f"{options.out}/messages",
            f"{options.out}/checkpoint",
            options.interval,
        )
    else:
        query = for_each_batch(
            decoded, show, new_folder(spark, "watch"), options.interval
        )
    query.awaitTermination()


def preview(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the first rows of a lake table's newest file that is readable and not empty."""
    lake = Lake(options.lake)
    topic = topic_name(options.table, options.database, options.db_schema)
    choice = lake_files.latest_nonempty_files(
        lake_files.filter_data_files(list_objects(spark, lake, topic), [topic])
    )
    lake_files.report_skipped_files(
        choice.passed_over, new_folder(spark, "passed-over")
    )
    if not choice.object_keys:
        print(f"{lake.table(topic)} has no readable file with rows.")
    for key in choice.object_keys:
        print(key)
        spark.read.parquet(escape_glob(f"{lake.root}/{key}")).show(
            options.rows, truncate=False
        )


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the result of a Spark SQL query over the lake, where each table goes by its name in the database."""
    lake = Lake(options.lake, options.format)
    for table, topic in _get_landed_topics(spark, options).items():
        scan_lake(spark, lake, topic).createOrReplaceTempView(table)
    spark.sql(options.query).show(options.rows, truncate=False)


def health(spark: SparkSession, options: argparse.Namespace) -> None:
    """Open every data file of the lake tables, and print how many are usable, empty or unreadable."""
    for topic in _get_landed_topics(spark, options).values():
        files = lake_files.file_health(
            lake_files.filter_data_files(list_objects(spark, Lake(options.lake), topic))
        )
        summary = files.groupBy("topic", "status").agg(
            F.count("*").alias("files"),
            F.sum("row_count").alias("rows"),
            F.min("object_key").alias("example"),
        )
        summary.show(truncate=False)


def compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy the lake tables into another lake, as few large files."""
    for topic in _get_landed_topics(spark, options).values():
        compact_table(
            spark,
            Lake(options.lake, options.format),
            topic,
            Lake(options.out),
            options.target_bytes,
        )


def snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Copy a running PostgreSQL database as of one moment, and publish its rows as snapshot messages."""
    registry = open_registry(spark, options.registry, _get_topic_names(options))
    taken_at = datetime.now(UTC)
    taken = take_snapshot(
        spark, _build_database(options), options.tables, f"{options.out}/tables"
    )
    publisher = Publisher(registry, options.database, options.db_schema)
    Archive(f"{options.out}/archive").create(
        publisher.snapshot_messages(taken.tables, taken_at, taken.lsn)
    )
    print(f"Snapshot taken. Capture the changes after log position {taken.lsn}.")


def generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Invent customers, products and orders, as Parquet tables or as inserts into a running database."""
    sizes = {table: getattr(options, table) for table in TABLES}
    if options.url:
        seed_database(spark, _build_database(options), sizes, options.seed)
    else:
        publish_tables(generate_tables(spark, **sizes, seed=options.seed), options.out)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job on a data folder, and print or write its result."""
    job = jobs()[options.job]
    settings = {}
    for name, text in options.set:
        convert = _SETTING_TYPES.get(
            job.__annotations__.get(name, "").removesuffix(" | None")
        )
        if convert is None:
            raise SystemExit(
                f"{options.job} has no setting {name} that can be given as text"
            )
        settings[name] = convert(text)
    result = job(spark, options.data_dir, **settings)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(options.rows)


def format_job_list() -> str:
    """List the ready-made jobs with their settings and purpose."""
    entries = []
    for name, job in jobs().items():
        settings = "".join(
            f" [{setting}]" for setting in list(inspect.signature(job).parameters)[2:]
        )
        entries.append(
            f"  {name}{settings}\n      {inspect.getdoc(job).splitlines()[0]}"
        )
    return "jobs:\n" + "\n".join(entries)


def _get_topic_names(options: argparse.Namespace) -> list[str]:
    return [
        topic_name(table, options.database, options.db_schema)
        for table in options.tables
    ]


def _get_landed_topics(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, str]:
    """Give the topic of each chosen table that the lake has."""
    topics = dict(zip(options.tables, _get_topic_names(options)))
    return {
        table: topic
        for table, topic in topics.items()
        if has_table(spark, Lake(options.lake), topic)
    }


def _build_database(options: argparse.Namespace) -> Database:
    login = {
        name: os.environ[variable]
        for name, variable in _LOGIN_VARIABLES.items()
        if variable in os.environ
    }
    return Database(
        options.url,
        {**login, "currentSchema": options.db_schema},
        connections=options.connections,
    )


def _pair(text: str) -> tuple[str, str]:
    name, found, value = text.partition("=")
    if not found:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, found {text}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    """Describe the commands and their options."""
    pairs = {"type": _pair, "action": "append", "default": [], "metavar": "NAME=VALUE"}

    session = argparse.ArgumentParser(add_help=False)
    session.add_argument("--conf", **pairs, help="a Spark setting")
    session.add_argument(
        "--s3-endpoint", help="URL of an S3-compatible store for s3a:// paths"
    )

    naming = argparse.ArgumentParser(add_help=False)
    naming.add_argument(
        "--database", default=DATABASE, help="first part of the topic names"
    )
    naming.add_argument(
        "--db-schema", default=DB_SCHEMA, help="second part of the topic names"
    )

    listed = argparse.ArgumentParser(add_help=False, parents=[naming])
    listed.add_argument(
        "--tables",
        type=_split_csv,
        default=list(TABLES),
        help="the captured tables, joined by commas",
    )

    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--format",
        default="parquet",
        help="format of the lake tables, such as parquet or delta",
    )

    connected = argparse.ArgumentParser(add_help=False)
    connected.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="connections per table",
    )

    captured = argparse.ArgumentParser(add_help=False, parents=[listed])
    captured.add_argument(
        "--registry",
        required=True,
        help="URL of the schema registry, or its Parquet export",
    )

    reading = argparse.ArgumentParser(add_help=False, parents=[captured])
    reading.add_argument(
        "--source",
        required=True,
        help="kafka://host:port, or the path of a message archive",
    )
    reading.add_argument(
        "--broker-option", **pairs, help="an option of Spark's Kafka source"
    )
    reading.add_argument(
        "--interval", help="keep running, with a batch this often, such as '10 seconds'"
    )

    parser = argparse.ArgumentParser(prog="rowtide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable[..., None], *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        about = {"help": action.__doc__, "description": action.__doc__}
        added = commands.add_parser(
            action.__name__, parents=[*parents, session], **about
        )
        added.formatter_class = argparse.RawDescriptionHelpFormatter
        added.set_defaults(action=action)
        return added

    options = command(ingest, reading, lake)
    options.add_argument("--mode", default="append", choices=INGEST_MODES)

    options = command(watch, reading)
    options.add_argument(
        "--out",
        help="folder for a table of the decoded messages, instead of printing them",
    )

    options = command(sql, listed, lake)
    options.add_argument("query")
    options.add_argument("--rows", type=int, default=20, help="rows to print")

    command(health, listed, lake)

    options = command(compact, listed, lake)
    options.add_argument(
        "--out", required=True, help="root folder of the lake for the copies"
    )
    options.add_argument(
        "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="size of a file"
    )

    options = command(preview, naming, lake)
    options.add_argument("--table", default="orders")
    options.add_argument("--rows", type=int, default=5)

    options = command(snapshot, captured, connected)
    options.add_argument("--url", required=True, help=_URL_HELP)
    options.add_argument(
        "--out", required=True, help="new folder for the copies and the message archive"
    )

    options = command(generate, naming, connected)
    target = options.add_mutually_exclusive_group(required=True)
    target.add_argument("--out", help="folder for the three tables")
    target.add_argument("--url", help=_URL_HELP)
    for name, default in {
        "customers": 5,
        "products": 5,
        "orders": 10,
        "seed": 42,
    }.items():
        options.add_argument(f"--{name}", type=int, default=default)

    options = command(run)
    options.epilog = format_job_list()
    options.add_argument("job", choices=jobs(), metavar="job")
    options.add_argument("data_dir")
    options.add_argument(
        "--set",
        **pairs,
        help="a setting of the job; times in ISO form, durations in seconds",
    )
    options.add_argument(
        "--result", help="new folder to write the result to, instead of printing it"
    )
    options.add_argument("--rows", type=int, default=20, help="rows to print")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    settings = storage_settings(
        getattr(options, "format", "parquet"), options.s3_endpoint
    ) | dict(options.conf)
    options.action(
        build_session(f"rowtide {options.action.__name__}", settings), options
    )
