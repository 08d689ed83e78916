"""Operations on data lake files, given as a table of ``object_key``, ``last_modified`` and ``file_bytes``."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import Row, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.functions.parquet_files import EMPTY, OK, describe_files, read_files
from rowtide.operators.sequences import Sequences
from rowtide.operators.shapes import as_struct_type, reverse_order, union_all
from rowtide.sources.folders import materialize, write_parquet
from rowtide.sources.tables import replace_table

logger = logging.getLogger(__name__)

_HEALTH_SCHEMA = "status string, row_count bigint, min_id bigint, max_id bigint"
_LISTING_COLUMNS = ("object_key", "topic", "last_modified", "size_bytes")

# Initial and maximum number of files per topic to open in one batch when searching for a usable file.
_FIRST_STEP, _LONGEST_STEP = 16, 4096


def filter_data_files(
    objects: DataFrame, topics: Sequence[str] | None = None
) -> DataFrame:
    """Filter to the data files of ``topics`` (all by default), adding ``topic`` and ``size_bytes``.

    A data file is under ``output/<topic>/``, ends in ``.parquet`` and has no path segment that starts
    with an underscore, as those hold table metadata.
    """
    key = F.col("object_key")
    prefixes = (
        ["output/"] if topics is None else [f"output/{topic}/" for topic in topics]
    )
    matches_prefix = F.lit(False)
    for prefix in prefixes:
        matches_prefix |= key.startswith(prefix)
    files = objects.where(
        matches_prefix
        & key.like("output/%/%")
        & key.endswith(".parquet")
        & ~key.contains("/_")
    )
    size = (
        F.col("size_bytes")
        if "size_bytes" in objects.columns
        else F.length("file_bytes").cast("bigint")
    )
    return files.withColumns(
        {"topic": F.split_part(key, F.lit("/"), F.lit(2)), "size_bytes": size}
    )


def _newest_first() -> list[Column]:
    return [reverse_order(F.unix_micros("last_modified")), F.col("object_key")]


def list_data_files(objects: DataFrame) -> DataFrame:
    """List every data file, with ``recency`` ranking each topic's files from newest to oldest."""
    files = filter_data_files(objects).select(
        "object_key", "topic", "last_modified", "size_bytes"
    )
    return Sequences(files, ["topic"], _newest_first()).number(files, "recency")


def file_health(files: DataFrame, schema: str | StructType | None = None) -> DataFrame:
    """Open each data file and report its ``status``, ``row_count`` and id range.

    If ``schema`` is given, a file with incompatible values is reported as ``mistyped``.
    """
    listing = files.select(*_LISTING_COLUMNS)
    output_schema = StructType(
        [*listing.schema, *as_struct_type(_HEALTH_SCHEMA)]
    ).toNullable()
    schemas = {
        "result": to_arrow_schema(output_schema),
        "stored": to_arrow_schema(as_struct_type(schema or StructType())),
    }
    return files.select(*_LISTING_COLUMNS, "file_bytes").mapInArrow(
        partial(describe_files, **schemas), output_schema
    )


def scan_readable_files(
    files: DataFrame,
    schema: str | StructType,
    metadata_cols: Sequence[str] = ("object_key",),
    limit: float = math.inf,
) -> DataFrame:
    """Read up to ``limit`` rows from each usable data file.

    Returns ``metadata_cols``, ``row_no`` and the ``schema`` columns, matched by name. No other columns are decoded.
    """
    return (
        _read_files(files, schema, metadata_cols, limit)
        .where(F.col("status") == OK)
        .drop("status")
    )


def preview(files: DataFrame, schema: str | StructType, num_rows: int = 5) -> DataFrame:
    """Read the first ``num_rows`` rows of each data file, in file order, without decoding the rest."""
    return scan_readable_files(files, schema, limit=num_rows)


@dataclass(frozen=True)
class ScanResult:
    """The rows read from usable data files, a listing of those files, and the ``status`` of skipped files."""

    rows: DataFrame
    used: DataFrame
    passed_over: DataFrame


def scan_with_status(files: DataFrame, schema: str | StructType) -> ScanResult:
    """Read like :func:`scan_readable_files`, recording in the same pass which files were skipped and why."""
    scanned = materialize(_read_files(files, schema, _LISTING_COLUMNS))
    is_usable = F.col("status") == OK
    rows = scanned.where(is_usable).select(
        "object_key", "row_no", *as_struct_type(schema).names
    )
    usable_files = scanned.where(F.col("row_no") == 0).select(*_LISTING_COLUMNS)
    return ScanResult(
        rows,
        usable_files,
        scanned.where(~is_usable).select(*_LISTING_COLUMNS, "status"),
    )


def _read_files(
    files: DataFrame,
    schema: str | StructType,
    metadata_cols: Sequence[str],
    limit: float = math.inf,
) -> DataFrame:
    file_schema = as_struct_type(schema)
    output_schema = StructType(
        [
            *files.select(*metadata_cols).schema,
            *as_struct_type("status string, row_no bigint"),
            *file_schema,
        ]
    )
    read_batches = partial(read_files, stored=to_arrow_schema(file_schema), limit=limit)
    return files.select(*metadata_cols, "file_bytes").mapInArrow(
        read_batches, output_schema.toNullable()
    )


def report_skipped_files(skipped_files: DataFrame, path: str) -> None:
    """Write a report of skipped files to ``path``, and log a warning for each status found."""
    report = skipped_files.select("object_key", "status", "last_modified", "size_bytes")
    written = replace_table(report.hint("rebalance"), path)
    for status, file_count, example in (
        written.groupBy("status").agg(F.count("*"), F.min("object_key")).collect()
    ):
        logger.warning(
            "Passed over %d %s files, such as %s; all are listed in %s",
            file_count,
            status,
            example,
            path,
        )


@dataclass(frozen=True)
class FileSelection:
    """The selected data files, and the health of newer files that were skipped as unusable."""

    object_keys: list[str]
    files: DataFrame
    passed_over: DataFrame


def latest_nonempty_files(
    files: DataFrame, schema: str | StructType | None = None
) -> FileSelection:
    """Select each topic's latest data file that is complete, non-empty and compatible with ``schema``, if given.

    Files are checked in batches, newest first. The batch size doubles, up to a cap, until a usable file is found.
    """
    rank = F.row_number().over(Window.partitionBy("topic").orderBy(*_newest_first()))
    candidates = files
    health_reports = []
    offset = 0
    batch_size = _FIRST_STEP
    while True:
        ranked = candidates.select("object_key", "last_modified", rank.alias("place"))
        batch = (
            ranked.where(
                (F.col("place") > offset) & (F.col("place") <= offset + batch_size)
            )
            .select(_file_sort_key())
            .collect()
        )
        health_reports.append(
            materialize(
                file_health(
                    _filter_files(files, [row.address for row in batch]), schema
                )
            )
        )
        health = union_all(health_reports)
        latest_by_topic = _latest_usable_file_keys(health)
        pending_topics = [
            topic for topic, file in latest_by_topic.items() if file is None
        ]
        if not pending_topics or len(batch) < batch_size:
            break
        candidates = files.where(F.col("topic").isin(*pending_topics))
        offset = offset + batch_size
        batch_size = min(2 * batch_size, _LONGEST_STEP)

    selected = {topic: file for topic, file in latest_by_topic.items() if file}
    is_newer = F.lit(True)
    for topic, file in selected.items():
        sort_key = F.struct(F.lit(file.age).cast("bigint"), F.lit(file.object_key))
        is_newer &= (F.col("topic") != topic) | (_file_sort_key() < sort_key)
    sort_keys = list(selected.values())
    return FileSelection(
        [file.object_key for file in sort_keys],
        _filter_files(files, sort_keys),
        health.where(is_newer),
    )


def _file_sort_key() -> Column:
    """Build a key that identifies a file and sorts newest first."""
    age, key = _newest_first()
    return F.struct(age.alias("age"), key).alias("address")


def _filter_files(files: DataFrame, sort_keys: Sequence[Row]) -> DataFrame:
    """Filter to a small set of files. The ``last_modified`` bound lets a file source prune older files unopened."""
    min_modified = F.timestamp_micros(
        reverse_order(F.lit(max((file.age for file in sort_keys), default=0)))
    )
    object_keys = [file.object_key for file in sort_keys]
    return files.where(
        F.col("object_key").isin(*object_keys)
        & (F.col("last_modified") >= min_modified)
    )


def _latest_usable_file_keys(health: DataFrame) -> dict[str, Row | None]:
    """Map each topic to the sort key of its latest usable file, or None if there is none."""
    return dict(
        health.groupBy("topic")
        .agg(F.min(F.when(F.col("status") == OK, _file_sort_key())))
        .collect()
    )


@dataclass(frozen=True)
class CompactionResult:
    """The compacted table as read back, and the status of the unreadable files that were skipped."""

    rows: DataFrame
    left_out: DataFrame


def compact_files(
    files: DataFrame, schema: str | StructType, path: str, target_bytes: int
) -> CompactionResult:
    """Rewrite data files as a new table at ``path`` with files of about ``target_bytes``, keeping every row.

    Each file is decoded once, nothing is shuffled, and the row count is verified after the write.
    """
    scan = scan_with_status(files, schema)
    rows = scan.rows.drop("object_key", "row_no")
    row_count = rows.count()
    total_bytes = scan.used.agg(F.sum("size_bytes")).first()[0] or 0
    file_count = max(1, math.ceil(total_bytes / target_bytes))
    # Partition sizes are uneven, so allow 25% over the target before a task starts a second file.
    write_parquet(
        rows.coalesce(file_count),
        path,
        maxRecordsPerFile=math.ceil(1.25 * row_count / file_count),
    )

    compacted = files.sparkSession.read.schema(rows.schema).parquet(path)
    if (written_count := compacted.count()) != row_count:
        raise RuntimeError(
            f"compaction read {row_count} rows but {path} holds {written_count}"
        )
    return CompactionResult(compacted, scan.passed_over.where(F.col("status") != EMPTY))
