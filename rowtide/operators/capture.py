"""Build CDC events (``before``, ``after``, ``op``) from tables and serialize them as framed Avro messages."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowtide.functions import frames
from rowtide.functions.avro_encode import Fields, with_avro
from rowtide.functions.avro_schema import parse_schema
from rowtide.model import (
    DATABASE,
    DB_SCHEMA,
    DELETE,
    INSERT,
    MESSAGE_SCHEMA,
    SNAPSHOT,
    UPDATE,
    topic_name,
)
from rowtide.operators.changelog import is_delete, infer_op, row_fields
from rowtide.operators.history import annotate_changes
from rowtide.operators.sequences import previous
from rowtide.operators.shapes import union_with_schema
from rowtide.sources.messages import Archive
from rowtide.sources.registry import Registry, key_subject, value_subject

logger = logging.getLogger(__name__)

# Connector metadata written to the source field of published envelopes.
CONNECTOR = "postgresql"
CONNECTOR_VERSION = "2.4.2"

# Broker timestamp type for producer-assigned timestamps (CreateTime).
_CREATE_TIME_TYPE = 0

TOPIC_PARTITIONS = 6


def snapshot_table(df: DataFrame, keys: Sequence[str] = ("id",)) -> DataFrame:
    """Convert each existing row to a snapshot event."""
    after_image = F.struct(*df.columns)
    return df.select(
        *keys,
        F.lit(None).alias("before"),
        after_image.alias("after"),
        F.lit(SNAPSHOT).alias("op"),
    )


def capture_changes(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Diff ``old_df`` and ``new_df`` into insert, update and delete events. Keys must be unique in each input."""
    before = old_df.select(*keys, F.struct(*old_df.columns).alias("before"))
    after = new_df.select(*keys, F.struct(*old_df.columns).alias("after"))
    changed = before.join(after, list(keys), "full").filter(
        ~F.col("before").eqNullSafe(F.col("after"))
    )
    return changed.withColumn("op", infer_op("before", "after"))


def log_to_events(
    log: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("id",)
) -> DataFrame:
    """Convert change log rows to CDC events. The source sends no old values, only a deleted row's ``keys``."""
    value_cols = [name for name in fields if name not in keys]
    images = {
        "before": F.when(is_delete(), F.struct(*keys)),
        "after": F.when(~is_delete(), F.struct(*keys, *value_cols)),
    }
    return log.withColumns(images).drop(*value_cols)


def rekey_log(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rewrite a change log keyed by ``id`` as if ``keys`` were the table's primary key.

    Redeliveries are dropped. A key change becomes a delete of the old key and an insert of the new one. A row
    with a null in ``keys`` is treated as absent.
    """
    has_key = ~is_delete() & reduce(and_, map(F.isnotnull, keys))
    keyed = log.withColumn("new_key", F.when(has_key, F.struct(*keys)))
    with_previous = annotate_changes(keyed, predecessor=previous(F.struct("new_key")))
    old_key = F.col("predecessor.new_key")
    new_key = F.col("new_key")
    op = (
        F.when(old_key == new_key, UPDATE)
        .when(F.col("op") == SNAPSHOT, SNAPSHOT)
        .otherwise(INSERT)
    )
    delete_event = F.struct(
        F.lit(DELETE).alias("op"),
        F.when(~old_key.eqNullSafe(new_key), old_key).alias("key"),
    )
    events = with_previous.withColumn(
        "step",
        F.explode(
            F.array(delete_event, F.struct(op.alias("op"), new_key.alias("key")))
        ),
    )
    updated_cols = {
        "op": F.col("step.op"),
        **{name: F.col("step.key")[name] for name in keys},
    }
    return (
        events.filter(F.isnotnull("step.key"))
        .withColumns(updated_cols)
        .select(*log.columns)
    )


@dataclass(frozen=True)
class Publisher:
    """Builds messages for a database's topics, serialized with the latest schemas in the registry.

    A message key consists of the columns in the table's key schema and always hashes to the same one of the topic's
    ``partitions``. Offsets increase from the topic's entry in ``first_offsets`` and are not contiguous. A table whose
    topic lacks a key or value schema is skipped with a warning.
    """

    registry: Registry
    database: str = DATABASE
    db_schema: str = DB_SCHEMA
    partitions: int = TOPIC_PARTITIONS
    first_offsets: Mapping[str, int] = field(default_factory=dict)

    def continuing(self, spark: SparkSession, archive: Archive) -> Publisher:
        """Return a publisher whose offsets start after the last ones in ``archive``."""
        return replace(self, first_offsets=archive.next_offsets(spark))

    def snapshot_messages(
        self,
        tables: Mapping[str, DataFrame],
        snapshot_ts: datetime,
        lsn: int | None = None,
    ) -> DataFrame:
        """Build a snapshot message for every row of ``tables``, including the row's numeric ``id`` if it has one.

        A snapshot has one message per key, so it needs no ordering and no shuffle.
        """
        timestamp_cols = dict.fromkeys(["commit_ts", "captured_ts"], F.lit(snapshot_ts))
        header_cols = {
            **timestamp_cols,
            "tx_id": F.lit(None).cast("bigint"),
            "lsn": F.lit(lsn).cast("bigint"),
        }
        topic_dfs = []
        for table, df in self.publishable(tables).items():
            events = snapshot_table(df, self._key_type(table).names).withColumns(
                header_cols
            )
            events = self._placed(events, table, F.monotonically_increasing_id())
            row_id = (
                F.col("after.id").try_cast("bigint")
                if "id" in df.columns
                else F.lit(None)
            )
            topic_dfs.append(
                self.encode_changes(events, table).withColumn("id", row_id)
            )
        return union_with_schema(
            _get_spark_session(tables), topic_dfs, f"id bigint, {MESSAGE_SCHEMA}"
        )

    def change_messages(
        self, logs: Mapping[str, DataFrame], order_by: Sequence[str] = ("seq",)
    ) -> DataFrame:
        """Build a message for every row of the change ``logs``, plus a tombstone at the offset after each delete.

        Offsets follow ``order_by``, which must uniquely order each key's changes. The ``seq`` and ``tombstone``
        columns trace each message back to its source change.
        """
        tombstone_flags = F.when(is_delete(), F.lit([False, True])).otherwise(
            F.lit([False])
        )
        offset = F.col("msg_offset") + F.col("tombstone").cast("int")
        value = F.when(~F.col("tombstone"), F.col("msg_value"))

        spark, topic_dfs = _get_spark_session(logs), []
        for table, log in self.publishable(logs).items():
            keys = self._key_type(table).names
            sorted_log, ordinal = _with_ordering(log, order_by, keys)
            fields = [name for name in log.columns if name == "id"] + row_fields(log)
            events = log_to_events(
                self._placed(sorted_log, table, ordinal), fields, keys
            )
            messages = self.encode_changes(events, table).withColumn(
                "tombstone", F.explode(tombstone_flags)
            )
            topic_dfs.append(
                messages.withColumns({"msg_offset": offset, "msg_value": value})
            )
        return union_with_schema(
            spark, topic_dfs, f"seq bigint, tombstone boolean, {MESSAGE_SCHEMA}"
        )

    def encode_changes(self, events: DataFrame, table: str) -> DataFrame:
        """Add all message columns except partition and offset. ``events`` must have the change log header columns."""
        topic = self.topic(table)
        source = {
            "version": CONNECTOR_VERSION,
            "connector": CONNECTOR,
            "name": self.database,
            "ts_ms": F.unix_millis("commit_ts"),
            "snapshot": F.when(F.col("op") == SNAPSHOT, "true").otherwise("false"),
            "db": self.database,
            "schema": self.db_schema,
            "table": table,
            "txId": F.col("tx_id"),
            "lsn": F.col("lsn"),
        }
        change_fields = {name: F.col(name) for name in ("before", "after", "op")}
        envelope = {
            **change_fields,
            "source": source,
            "ts_ms": F.unix_millis("captured_ts"),
        }
        key_fields = {name: F.col(name) for name in self._key_type(table).names}
        keyed = self._framed(events, "msg_key", key_fields, key_subject(topic))
        metadata_cols = {
            "topic": F.lit(topic),
            "msg_ts": F.col("captured_ts"),
            "ts_type": F.lit(_CREATE_TIME_TYPE),
        }
        return self._framed(
            keyed, "msg_value", envelope, value_subject(topic)
        ).withColumns(metadata_cols)

    def topic(self, table: str) -> str:
        """Return the topic name for a table."""
        return topic_name(table, self.database, self.db_schema)

    def _framed(
        self, events: DataFrame, output_col: str, fields: Fields, subject: str
    ) -> DataFrame:
        version = self.registry.latest(subject)
        return with_avro(
            events,
            output_col,
            fields,
            parse_schema(version.schema_json),
            frames.header(version.schema_id),
        )

    def _key_type(self, table: str) -> StructType:
        return parse_schema(
            self.registry.latest(key_subject(self.topic(table))).schema_json
        ).spark_type

    def _placed(self, df: DataFrame, table: str, ordinal: Column) -> DataFrame:
        """Assign a partition by key hash and an offset by ``ordinal``, reserving every other offset for a tombstone."""
        offset = 2 * ordinal + self.first_offsets.get(self.topic(table), 0)
        key_cols = [
            F.col(key_field.name).cast(key_field.dataType)
            for key_field in self._key_type(table)
        ]
        partition_no = F.pmod(F.hash(*key_cols), F.lit(self.partitions))
        return df.withColumns({"partition_no": partition_no, "msg_offset": offset})

    def publishable(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Return the tables whose topics have both a key and a value schema registered."""
        publishable_tables = {}
        for table, df in tables.items():
            topic = self.topic(table)
            if self.registry.latest(key_subject(topic)) and self.registry.latest(
                value_subject(topic)
            ):
                publishable_tables[table] = df
            else:
                logger.warning(
                    "Not publishing to %s: the registry lacks its key or value schema",
                    topic,
                )
        return publishable_tables


def _with_ordering(
    log: DataFrame, order_by: Sequence[str], keys: Sequence[str]
) -> tuple[DataFrame, Column]:
    """Return the log and a non-negative ordinal that increases with ``order_by``.

    Arrival order needs no shuffle, since ``seq`` provides the ordinal unless offsets would overflow. Other orderings
    use a range-partitioned sort, which avoids hot-key skew and shuffles rows rather than their much larger envelopes.
    """
    if list(order_by) == ["seq"]:
        min_seq, max_seq = log.agg(F.min("seq"), F.max("seq")).fillna(0).first()
        if max_seq - min_seq < 2**60:
            return log.sortWithinPartitions("seq"), F.col("seq") - min_seq
    return (
        log.repartitionByRange(*order_by).sortWithinPartitions(*order_by, *keys),
        F.monotonically_increasing_id(),
    )


def _get_spark_session(tables: Mapping[str, DataFrame]) -> SparkSession:
    return next(iter(tables.values())).sparkSession
