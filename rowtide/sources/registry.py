"""Schema registry access: the versioned Avro key and value schemas of each topic.

Schemas determine the columns of a query plan, so they are loaded at job startup. Their count scales with the
captured tables and their migrations, not with data volume.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterable, Sequence
from contextlib import suppress
from dataclasses import asdict, dataclass
from typing import Any
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from rowtide.functions.avro_derive import derive_envelope_schema, derive_key_schema
from rowtide.functions.avro_schema import (
    AvroType,
    SchemaError,
    parse_schema,
    widest_type,
)
from rowtide.sources.dataset import SCHEMAS, read_table

logger = logging.getLogger(__name__)

_TIMEOUT_SECONDS = 30


def key_subject(topic: str) -> str:
    """Return the subject name for a topic's key schemas."""
    return f"{topic}-key"


def value_subject(topic: str) -> str:
    """Return the subject name for a topic's value schemas."""
    return f"{topic}-value"


@dataclass(frozen=True, order=True)
class SchemaVersion:
    """A registered version of a subject's schema."""

    subject: str
    version_no: int
    schema_id: int
    schema_json: str


@dataclass(frozen=True)
class Registry:
    """A point-in-time snapshot of the schema registry."""

    versions: frozenset[SchemaVersion]

    @classmethod
    def of(cls, versions: Iterable[SchemaVersion]) -> Registry:
        """Create a registry from ``versions``."""
        return cls(frozenset(versions))

    @classmethod
    def from_table(cls, table: DataFrame) -> Registry:
        """Load a registry from a DataFrame with ``subject``, ``version_no``, ``schema_id`` and ``schema_json``."""
        rows = table.select(
            "subject", "version_no", "schema_id", "schema_json"
        ).collect()
        return cls.of(SchemaVersion(*row) for row in rows)

    @classmethod
    def from_service(cls, url: str, topics: Iterable[str]) -> Registry:
        """Fetch every key and value schema for ``topics`` from the schema registry REST API."""
        versions = []
        for topic in topics:
            for subject in (key_subject(topic), value_subject(topic)):
                versions_url = (
                    f"{url.rstrip('/')}/subjects/{quote(subject, safe='')}/versions"
                )
                for version_no in _fetch_listing(versions_url):
                    response = _fetch(f"{versions_url}/{version_no}")
                    versions.append(
                        SchemaVersion(
                            subject, version_no, response["id"], response["schema"]
                        )
                    )
        return cls.of(versions)

    @classmethod
    def derived(cls, topic: str, row: StructType, keys: Sequence[str]) -> Registry:
        """Create a registry with a topic's initial key and value schemas, derived from its table schema."""
        schemas = {
            key_subject(topic): derive_key_schema(row, keys),
            value_subject(topic): derive_envelope_schema(row, keys),
        }
        return cls.of(
            SchemaVersion(subject, 1, schema_id, schemas[subject])
            for schema_id, subject in enumerate(schemas, 1)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Export the registry as a DataFrame that :meth:`from_table` can load."""
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS["schema_versions"]))
        return spark.createDataFrame(
            pa.Table.from_pylist(list(map(asdict, sorted(self.versions))), schema)
        ).coalesce(1)

    def topics(self) -> list[str]:
        """List the topics that have a value schema."""
        suffix = value_subject("")
        subjects = {version.subject for version in self.versions}
        return sorted(
            subject.removesuffix(suffix)
            for subject in subjects
            if subject.endswith(suffix)
        )

    def history(self, subject: str) -> list[SchemaVersion]:
        """List a subject's versions, oldest first."""
        return sorted(
            version for version in self.versions if version.subject == subject
        )

    def latest(self, subject: str) -> SchemaVersion | None:
        """Return a subject's latest version, or None if the subject does not exist."""
        return max(self.history(subject), default=None)

    def schemas(self, subject: str) -> dict[int, AvroType]:
        """Return the schemas from :meth:`all_schemas` that can be merged with all earlier compatible versions."""
        compatible, merged_type = {}, StructType()
        for schema_id, schema in self.all_schemas(subject).items():
            with suppress(SchemaError):
                merged_type, compatible[schema_id] = (
                    widest_type(merged_type, schema.spark_type),
                    schema,
                )
        return compatible

    def clashing_schemas(self, subject: str) -> dict[int, AvroType]:
        """Return the incompatible schemas, where a field's old and new types have no common wider type."""
        compatible = self.schemas(subject)
        return {
            schema_id: schema
            for schema_id, schema in self.all_schemas(subject).items()
            if schema_id not in compatible
        }

    def all_schemas(self, subject: str) -> dict[int, AvroType]:
        """Return a subject's schemas by ID, oldest first. Schemas that fail to parse are skipped with a warning."""
        schemas = {}
        for version in self.history(subject):
            try:
                schemas[version.schema_id] = parse_schema(version.schema_json)
            except SchemaError as error:
                logger.warning(
                    "Ignoring version %d of %s: %s", version.version_no, subject, error
                )
        return schemas

    def latest_schema(self, subject: str) -> AvroType | None:
        """Return a subject's latest schema, or None if it is missing or fails to parse."""
        latest = self.latest(subject)
        return latest and self.all_schemas(subject).get(latest.schema_id)

    def bound_topics(self, topics: Iterable[str]) -> list[str]:
        """Return the topics that have a value schema, logging a warning for each one skipped."""
        registered_topics = []
        for topic in dict.fromkeys(topics):
            if self.latest(value_subject(topic)):
                registered_topics.append(topic)
            else:
                logger.warning(
                    "Skipping topic %s: the registry has no schema for its values",
                    topic,
                )
        return registered_topics


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Load the registry from a data directory."""
    return Registry.from_table(read_table(spark, data_dir, "schema_versions"))


def open_registry(
    spark: SparkSession, location: str, topics: Iterable[str]
) -> Registry:
    """Load the registry from a service URL or a Parquet export."""
    if location.startswith(("http://", "https://")):
        return Registry.from_service(location, topics)
    return Registry.from_table(
        spark.read.schema(SCHEMAS["schema_versions"]).parquet(location)
    )


def _fetch(url: str) -> Any:
    with urlopen(url, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)


def _fetch_listing(url: str) -> list[int]:
    """Fetch a subject's version numbers. An unknown subject (404) yields an empty list; other errors propagate."""
    try:
        return _fetch(url)
    except HTTPError as error:
        if error.code == 404:
            return []
        raise
