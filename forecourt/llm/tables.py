"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from forecourt.session import QUERY_SETTINGS, set_defaults
from forecourt.sources.inputs import Inputs

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Arrow batches are held off-heap in both the JVM and Python, and can reach 64 MB by default.
TEXT_SETTINGS = {**QUERY_SETTINGS, "spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all of ``<data_dir>/<name>.parquet``."""
    set_defaults(spark, TEXT_SETTINGS)
    return spark.read.parquet(Inputs(spark, data_dir).path(name))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition ``df`` to the default parallelism if it has fewer partitions than that.

    Like ``read_table``, this applies any ``TEXT_SETTINGS`` not already set on the session.
    """
    set_defaults(df.sparkSession, TEXT_SETTINGS)
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def resolve_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ[TOKENIZER_DIR_ENV_VAR], filename)
