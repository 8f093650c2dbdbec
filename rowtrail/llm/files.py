"""Read and write binary files on the shared file system from inside Spark tasks.

A task that writes such files names them uniquely and reports the names in its output rows. Those rows are committed
by Spark's own writer, so files from failed or duplicate task attempts are never listed or read.
"""

from __future__ import annotations

import posixpath
import re

import pyarrow as pa
from pyarrow import fs


def create_file(location: str) -> pa.NativeFile:
    """Open a new file for writing, creating parent directories as needed."""
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None)


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(location)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path."""
    if location.startswith(("file:", "/")):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", location)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", location))
