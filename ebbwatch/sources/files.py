"""Small-file I/O and directory utilities for Hadoop-compatible file systems."""

from __future__ import annotations

import io
import json
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from importlib import resources
from typing import Any

from pyspark.sql import SparkSession

from ebbwatch.errors import MissingInputError, OutputConflictError
from ebbwatch.runtime import get_shared_folder

_PACKAGE_ARCHIVE = "ebbwatch-tasks.zip"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path or URI."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists or matches anything as a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) or bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str, description: str) -> str:
    """Return `path` if it exists; otherwise raise `MissingInputError` naming the expected input."""
    if not exists(spark, path):
        raise MissingInputError(f"No {description} at {path}")
    return path


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist.

    Entries that Spark treats as hidden are excluded.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def require_safe_overwrite(spark: SparkSession, path: str, extension: str) -> str:
    """Return `path` if it is unused or contains only part files with `extension`; otherwise raise.

    Spark's overwrite mode deletes everything in a directory, so a mistyped path would lose data.
    """
    for name in list_folder(spark, path):
        if not (name.startswith("part-") and name.endswith(extension)):
            raise OutputConflictError(
                f"{path} holds {name}; choose another path for the output"
            )
    return path


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Write a single JSON document, serializing timestamps as strings."""
    _write_bytes(spark, path, json.dumps(content, indent=2, default=str).encode())


def _write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a single JSON document."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def atomic_rename(spark: SparkSession, source_path: str, target_path: str) -> None:
    """Atomically rename a file, raising `FileExistsError` if the target already exists."""
    fs, target = _get_fs_and_path(spark, target_path)
    if fs.exists(target) or not fs.rename(
        _get_fs_and_path(spark, source_path)[1], target
    ):
        raise FileExistsError(f"{target_path} was written by another job")


def allocate_temp_folder(
    spark: SparkSession, prefix: str
) -> tuple[str, Callable[[], object]]:
    """Return a unique path starting with `prefix` and a callback that deletes it recursively."""
    path = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return path, lambda: fs.delete(hadoop_path, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a temporary directory path in shared scratch storage and delete it on exit."""
    path, cleanup = allocate_temp_folder(spark, f"{get_shared_folder(spark)}/{name}")
    try:
        yield path
    finally:
        cleanup()


def ship_package(spark: SparkSession) -> None:
    """Zip and distribute ebbwatch so that executors can import it without installing it."""
    if any(name.endswith(_PACKAGE_ARCHIVE) for name in spark.sparkContext.listFiles):
        return
    buffer = io.BytesIO()
    pending = [("ebbwatch", resources.files("ebbwatch"))]
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, entry in pending:
            if entry.is_dir():
                pending += [
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                ]
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    path = f"{get_shared_folder(spark)}/{_PACKAGE_ARCHIVE}"
    _write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
