"""Binary files in shared storage, written and read by tasks.

Paths are URIs that pyarrow can open (``file``, ``hdfs``, ``s3``, ``gs``) or absolute local paths.  A
task writes under a name of its own and reports it only when the file is complete, so files left by
lost or repeated attempts are never listed and never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow import fs


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """A new file with a unique name in ``folder``: its path and its output stream."""
    path = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, inside = fs.FileSystem.from_uri(path)
    store.create_dir(inside.rpartition("/")[0], recursive=True)
    return path, store.open_output_stream(inside, compression=None)


def open_file(path: str) -> pa.NativeFile:
    """An existing file, for reading at any offset."""
    store, inside = fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)
