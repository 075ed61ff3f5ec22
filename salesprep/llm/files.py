"""Binary files in the shared work folder, written and read inside tasks."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame

#: Most tasks that read files at once.
TASKS = 10_000


def storage(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path (local, HDFS or an object store) and the path within it."""
    if re.match(r"file:/(?!//)", path):
        path = "file:///" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


def new_file(folder: str, suffix: str):
    """``(path, stream)`` of a fresh file.

    Every attempt at a task writes files of its own. The rows that the task
    returns name them, so files of lost or repeated attempts are never read.
    """
    name = f"{folder}/{uuid.uuid4().hex}{suffix}"
    system, path = storage(name)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    return name, system.open_output_stream(path, compression=None)


def spread(files: DataFrame, *columns: str) -> DataFrame:
    """The list of files or ranges, dealt out so that about each row gets a task of its own."""
    return files.repartition(max(1, min(files.count(), TASKS)), *columns)
