"""Spark session setup, shared scratch space and concurrent job execution."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forecourt.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

QUERY_SETTINGS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so wide stages run faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Duplicate keys are valid in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_active_scratch_space: ContextVar[str | None] = ContextVar(
    "scratch_space", default=None
)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session; ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("forecourt")
    if master:
        builder = builder.master(master)
    merged_settings = {**STARTUP_SETTINGS, **QUERY_SETTINGS, **(settings or {})}
    return builder.config(map=merged_settings).getOrCreate()


def set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the settings that are not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


def _get_local_temp_folder() -> str:
    folder = tempfile.TemporaryDirectory(
        prefix="forecourt-", ignore_cleanup_errors=True
    )
    atexit.register(folder.cleanup)
    return folder.name


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs in a single process falls back to a temporary folder of its own,
    which is removed when the program ends.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_folder or _get_local_temp_folder())
    return configured_folder or sc.getCheckpointDir()


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Store intermediate tables in a temporary folder that is removed when the context exits.

    Commands and micro-batches run in this context so that only their published output persists.
    """
    with files.temporary_folder(spark, get_shared_folder(spark)) as folder:
        token = _active_scratch_space.set(folder)
        try:
            yield
        finally:
            _active_scratch_space.reset(token)


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the active scratch folder, falling back to the shared folder."""
    return _active_scratch_space.get() or get_shared_folder(spark).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, preserving its partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame as Parquet in the scratch folder and read it back.

    Unlike a checkpoint, this supports column pruning and gives Spark accurate size statistics
    for choosing between a broadcast join and a shuffle join.
    """
    path = new_scratch_path(df.sparkSession, "spill")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a derived lookup table with one row per key to a DataFrame whose keys may be skewed.

    The lookup table is materialised first so that Spark can broadcast it if its actual size
    allows. Otherwise Spark reshuffles both sides, which lets it split skewed partitions.
    """
    return df.join(spill(lookup_df), list(on), how)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of fitted values or run metadata without starting Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Run the Spark jobs for each ``func(item)`` concurrently and return results in input order."""
    get_shared_folder(spark)
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results."""
    return map_concurrently(spark, lambda step: step(), steps)
