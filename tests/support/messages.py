"""Row-by-row decoding of a data directory's messages, and the expected output of the ingestion jobs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from rowtide.model import TOPICS
from tests.support.plain_avro import FrameCodec
from tests.support.tables import Row, stored_rows


def load_frame_codec(data_dir: str) -> FrameCodec:
    return FrameCodec(stored_rows(data_dir, "schema_versions"))


@cache
def all_decoded(data_dir: str) -> list[Row]:
    codec = load_frame_codec(data_dir)
    messages = stored_rows(data_dir, "topic_messages")
    for message in messages:
        for part in ("key", "value"):
            message[part], message[f"{part}_error"] = codec.read(
                f"{message['topic']}-{part}", message[f"msg_{part}"]
            )
        value = message["value"] or {}
        message |= {
            name: value.get(name) or {} for name in ("before", "after", "source")
        }
    return messages


def read_decoded_messages(
    data_dir: str, topics: Sequence[str] = TOPICS, tombstones: bool = False
) -> list[Row]:
    """Return messages with ``key``, ``value`` and decode errors; ``before``, ``after`` and ``source`` may be empty."""
    topic_messages = [
        message for message in all_decoded(data_dir) if message["topic"] in topics
    ]
    return [
        message
        for message in topic_messages
        if tombstones or message["msg_value"] is not None
    ]


def position(message: Row, *extra_columns: str) -> Row:
    return {
        name: message[name] for name in ("partition_no", "msg_offset", *extra_columns)
    }


def replica_rows(messages: Iterable[Row]) -> list[Row]:
    def sort_key(message: Row) -> tuple:
        lsn = message["source"]["lsn"]
        return (
            lsn is not None,
            lsn or 0,
            -message["partition_no"],
            -message["msg_offset"],
        )

    changes = sorted(
        (message for message in messages if message["after"] or message["before"]),
        key=sort_key,
    )
    latest_by_key = {
        (change["topic"], (change["after"] or change["before"])["id"]): change
        for change in changes
    }
    upserts = [change for change in latest_by_key.values() if change["after"]]
    return [
        {"topic": change["topic"], **change["after"], "lsn": change["source"]["lsn"]}
        for change in upserts
    ]
