"""File I/O on the cluster's shared storage, for tasks that stream data in formats Spark cannot read or write."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark-style path or URI to a PyArrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub(r"^file:/*", "/", location)
    return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", location))


def open_file(location: str) -> pa.NativeFile:
    """Open a file for sequential reading, without decompressing it."""
    filesystem, path = resolve_filesystem(location)
    return filesystem.open_input_stream(path, compression=None)


@contextmanager
def new_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success. A failed task leaves at most the temporary file."""
    filesystem, path = resolve_filesystem(location)
    directory = path.rpartition("/")[0]
    temp_path = f"{directory}/.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(directory)
    with filesystem.open_output_stream(temp_path, buffer_size=2**20) as stream:
        yield stream
    filesystem.move(temp_path, path)


@contextmanager
def own_folder(parent: str) -> Iterator[fs.FileSystem]:
    """Create a temporary directory under ``parent``, unique to this task attempt, and delete it on exit."""
    filesystem, path = resolve_filesystem(f"{parent}/{uuid.uuid4().hex}")
    filesystem.create_dir(path)
    try:
        yield fs.SubTreeFileSystem(path, filesystem)
    finally:
        filesystem.delete_dir(path)
