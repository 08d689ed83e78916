"""Extract stream progress from checkpoint files, given a DataFrame of the lake's objects."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowtide.operators.sequences import Sequences, previous
from rowtide.sources.folders import materialize

# Spark writes an offset file before each micro-batch. Its last line contains the batch's end offsets on the broker.
_OFFSET_FILE_PATTERN = r"\Acheckpoints/([^/]+)/offsets/(0|[1-9][0-9]{0,17})\z"
_OFFSETS_SCHEMA = "map<string, map<string, bigint>>"


def batch_offsets(objects: DataFrame) -> DataFrame:
    """Return the end offset and offset delta of each checkpointed batch, per topic partition.

    ``advance`` is relative to the partition's previous checkpointed batch, so it is negative if the stream was
    rewound. Files with no broker offsets for their topic are skipped.
    """
    object_key = F.col("object_key")
    text = F.try_validate_utf8(F.col("file_bytes").cast("string"))
    offset_files = objects.filter(
        object_key.startswith("checkpoints/") & object_key.rlike(_OFFSET_FILE_PATTERN)
    ).select(
        F.regexp_extract(object_key, _OFFSET_FILE_PATTERN, 1).alias("topic"),
        F.regexp_extract(object_key, _OFFSET_FILE_PATTERN, 2)
        .cast("bigint")
        .alias("batch_id"),
        F.col("last_modified").alias("planned_ts"),
        F.from_json(
            F.substring_index(F.btrim(text, F.lit("\n")), "\n", -1), _OFFSETS_SCHEMA
        ).alias("offsets"),
    )
    exploded = offset_files.select(
        "*",
        F.explode(F.try_element_at("offsets", "topic")).alias(
            "partition", "end_offset"
        ),
    )
    partition_no = F.col("partition").try_cast("int").alias("partition_no")
    end_offsets = materialize(
        exploded.select(
            "topic", partition_no, "batch_id", "planned_ts", "end_offset"
        ).dropna()
    )

    sequences = Sequences(end_offsets, ["partition_no", "topic"], ["batch_id"])
    with_previous = sequences.annotate(
        end_offsets,
        previous_batch_id=previous("batch_id"),
        start_offset=previous("end_offset"),
    )
    return with_previous.withColumn(
        "advance", F.try_subtract("end_offset", "start_offset")
    ).drop("start_offset")
