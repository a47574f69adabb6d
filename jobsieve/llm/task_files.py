"""Direct file I/O from Spark tasks, on any filesystem that Arrow supports.

Each task attempt writes uniquely named files and records them in a manifest table that Spark
commits. Readers use that manifest, so files orphaned by failed or speculative attempts are never
read.
"""

import posixpath
import re
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

_BUFFER_BYTES = 1 << 20


def new_file_name(extension: str) -> str:
    return f"shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.{extension}"


def create_file(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads with `read_at`."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", location))
