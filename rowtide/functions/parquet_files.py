"""Read Parquet files from a binary column, for use with ``mapInArrow``.

Each file is decoded once, batch by batch, and is accepted or rejected as a whole. Spark's ``ignoreCorruptFiles``
would keep the rows read before the corruption, and doesn't report which files it skipped.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from rowtide.functions.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

OK = "ok"
EMPTY = "empty"
UNREADABLE = "unreadable"
MISTYPED = "mistyped"

_BATCH_ROWS = 65_536


class _ColumnTypeError(Exception):
    """Raised when a file is readable but a column can't be cast to the requested type."""


def describe_files(
    files: Iterable[pa.RecordBatch], result: pa.Schema, stored: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Replace ``file_bytes`` with ``status`` (checked against ``stored``), ``row_count``, ``min_id`` and ``max_id``."""
    for batch in files:
        metadata = batch.drop_columns("file_bytes")
        stats_schema = pa.schema(list(result)[metadata.num_columns :])
        stats = pa.RecordBatch.from_pylist(
            [_get_file_stats(content, stored) for content in batch["file_bytes"]],
            stats_schema,
        )
        yield pa.record_batch([*metadata.columns, *stats.columns], names=result.names)


def read_files(
    files: Iterable[pa.RecordBatch], stored: pa.Schema, limit: float = math.inf
) -> Iterator[pa.RecordBatch]:
    """Expand ``file_bytes`` into up to ``limit`` rows per file: ``status``, ``row_no`` and the ``stored`` columns.

    Columns are matched by name. An empty or rejected file yields one row, null except for its metadata and status.
    """
    null_row = pa.Table.from_pylist(
        [{}], stored.insert(0, pa.field("row_no", pa.int64()))
    )
    for batch in files:
        metadata = pa.Table.from_batches([batch.drop_columns("file_bytes")])
        pending, pending_row_count = [], 0
        for file_index, content in enumerate(batch["file_bytes"]):
            buffer = _RowBuffer(stored)
            status = _scan_file(content, buffer.add, stored.names, limit)
            for rows in buffer.release() if status == OK else [null_row]:
                pending.append((file_index, status, rows))
                pending_row_count += len(rows)
                if pending_row_count >= _BATCH_ROWS:
                    yield from _combine_with_file_metadata(metadata, pending)
                    pending, pending_row_count = [], 0
        if pending:
            yield from _combine_with_file_metadata(metadata, pending)


class _RowBuffer:
    """Buffers a file's rows until the scan succeeds. Full batches are compressed to limit memory use."""

    def __init__(self, stored: pa.Schema):
        self._stored = stored
        self._parts: list[pa.Table | pa.Buffer] = []
        self._count = 0

    def add(self, batch: pa.RecordBatch) -> None:
        row_no = np.arange(self._count, self._count + len(batch))
        rows = pa.table(
            {
                "row_no": row_no,
                **{field.name: _cast_column(batch, field) for field in self._stored},
            }
        )
        self._count += len(batch)
        if len(batch) < _BATCH_ROWS:
            self._parts.append(rows)
            return
        sink = pa.BufferOutputStream()
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
            writer.write_table(rows)
        self._parts.append(sink.getvalue())

    def release(self) -> Iterator[pa.Table]:
        return (
            part if isinstance(part, pa.Table) else pa.ipc.open_stream(part).read_all()
            for part in self._parts
        )


def _combine_with_file_metadata(
    metadata: pa.Table, parts: list[tuple[int, str, pa.Table]]
) -> list[pa.RecordBatch]:
    """Concatenate rows from multiple files, prepending each row's file metadata and status columns."""
    file_indices, statuses, tables = zip(*parts)
    file_info = metadata.take(list(file_indices)).append_column("status", [statuses])
    file_info = file_info.take(np.repeat(range(len(parts)), list(map(len, tables))))
    rows = pa.concat_tables(tables)
    names = [*file_info.column_names, *rows.column_names]
    return (
        pa.table([*file_info.columns, *rows.columns], names=names)
        .combine_chunks()
        .to_batches()
    )


def _scan_file(
    content: pa.BinaryScalar,
    on_batch: Callable[[pa.RecordBatch], None],
    columns: list[str] | None,
    limit: float = math.inf,
) -> str:
    """Pass up to ``limit`` rows to ``on_batch`` and return the file's status.

    Reads the requested ``columns`` that exist in the file, or all columns if ``columns`` is None.
    """
    row_count = 0
    try:
        file = pq.ParquetFile(
            pa.BufferReader(content.as_buffer() or b""),
            coerce_int96_timestamp_unit="us",
        )
        for batch in file.iter_batches(
            max(1, min(limit, _BATCH_ROWS)), columns=columns, use_threads=False
        ):
            on_batch(batch.slice(0, min(len(batch), limit - row_count)))
            row_count += len(batch)
            if row_count >= limit:
                break
    except MemoryError:
        raise
    except _ColumnTypeError:
        return MISTYPED
    except (pa.ArrowException, OSError, UnicodeDecodeError):
        return UNREADABLE
    return OK if row_count else EMPTY


def _cast_column(batch: pa.RecordBatch, field: pa.Field) -> pa.Array:
    if field.name not in batch.column_names:
        return pa.nulls(len(batch), field.type)
    column = batch[field.name]
    if column.type == field.type:
        return column
    try:
        return column.cast(options=pc.CastOptions(field.type, allow_time_truncate=True))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError, pa.ArrowTypeError) as error:
        raise _ColumnTypeError(field.name) from error


def _get_file_stats(content: pa.BinaryScalar, stored: pa.Schema) -> dict[str, object]:
    batch_sizes, id_bounds = [], []

    def collect_stats(batch: pa.RecordBatch) -> None:
        for field in stored:
            _cast_column(batch, field)
        batch_sizes.append(len(batch))
        if "id" in batch.column_names and pa.types.is_integer(batch["id"].type):
            id_bounds.extend(
                bound
                for bound in pc.min_max(batch["id"]).as_py().values()
                if bound is not None
            )

    status = _scan_file(content, collect_stats, None)
    if status not in (OK, EMPTY):
        return {"status": status}
    id_range = {
        "min_id": min(id_bounds, default=None),
        "max_id": max(id_bounds, default=None),
    }
    return {"status": status, "row_count": sum(batch_sizes), **id_range}
