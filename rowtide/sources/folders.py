"""Helpers for the cluster's shared file system, used to store job output and truncate lineage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Sequence
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from rowtide.session import WRITE_SETTINGS, default_settings


def shared_root(spark: SparkSession) -> str:
    """Give the folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowtide-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the shared root."""
    return f"{shared_root(spark)}/rowtide/{label}-{uuid.uuid4().hex}"


def write_parquet(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: object
) -> None:
    """Write ``rows`` as Parquet. ``folder`` must not exist unless ``options`` sets a different save ``mode``."""
    with default_settings(rows.sparkSession, WRITE_SETTINGS):
        rows.write.save(
            folder, "parquet", partitionBy=list(partition_by) or None, **options
        )


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` to a shared scratch table that survives executor loss, and read it back.

    Creates a scratch directory that is deleted when the application exits.
    """
    spark = rows.sparkSession
    folder = new_folder(spark, "scratch")
    write_parquet(rows, folder, partition_by)
    fs, path = _get_fs_and_path(spark, folder)
    fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(folder)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match the glob ``pattern``. A missing directory yields an empty list."""
    fs, path = _get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    matches = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(path)
    )
    # Join the paths in the JVM to avoid several Py4J round trips per path in a large directory.
    return (
        getattr(spark._jvm, "scala.Predef")
        .genericWrapArray(matches)
        .mkString("\0")
        .split("\0")
        if matches
        else []
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a file."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.isFile(path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory if it does not exist."""
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. ``target`` must not exist."""
    fs, path = _get_fs_and_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_get_fs_and_path(spark, source)[1], path):
        raise OSError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file."""
    temp_path = f"{location.rpartition('/')[0]}/.{uuid.uuid4().hex}"
    fs, path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(path)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, location)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    fs, path = _get_fs_and_path(spark, location)
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under ``folder``."""
    fs, path = _get_fs_and_path(spark, folder)
    return fs.getContentSummary(path).getLength()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in Spark's file listings."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", text)


def _get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
