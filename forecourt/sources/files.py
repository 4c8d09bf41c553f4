"""Utilities for small files and folder listings on any file system configured in Spark."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64


def _locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path``, for which PySpark has no public API."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified path that is independent of the working directory."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def write_json(spark: SparkSession, path: str, content: dict[str, Any]) -> None:
    """Create a small JSON file atomically."""
    file_system, target_path = _locate(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(json.dumps(content, indent=1, default=str).encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"could not create {path}")


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a JSON file written by ``write_json``."""
    file_system, hadoop_path = _locate(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _locate(spark, path)
    return file_system.exists(hadoop_path)


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a folder to a new path."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    copy_args = *_locate(spark, source), *_locate(spark, target)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, False, hadoop_conf)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    file_system, hadoop_path = _locate(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` and remove it when the context exits."""
    path = f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    file_system, hadoop_path = _locate(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Return a metadata hash that changes when a file under ``paths`` is added, removed or rewritten."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    digest = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    return f"{(digest or 0) % 2**64:016x}"
