"""Input tables, stored as Parquet files or folders named ``<table>.parquet`` in one data folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from forecourt.schemas import INPUT_TABLES
from forecourt.session import QUERY_SETTINGS, set_defaults
from forecourt.sources import files


@dataclass(frozen=True)
class Inputs:
    """Reads the tables in a data folder with their declared schemas.

    Applies any missing ``QUERY_SETTINGS`` to sessions not created by ``build_session``.
    """

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        set_defaults(self.spark, QUERY_SETTINGS)

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{str(self.data_dir).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table as a plain scan that supports predicate pushdown and column pruning."""
        return self.spark.read.schema(INPUT_TABLES[table]).parquet(self.path(table))

    def documents(self, table: str, dedup_key: str | None = None) -> DataFrame:
        """Read a table of pages or files for parsing, optionally deduplicated by ``dedup_key``.

        Markup compresses well, so a few input splits can require a lot of parsing. The table is
        therefore repartitioned evenly, but only if it has fewer splits than the cluster has cores.
        """
        source_df = self.read(table)
        documents_df = source_df.dropDuplicates([dedup_key]) if dedup_key else source_df
        num_cores = self.spark.sparkContext.defaultParallelism
        return (
            documents_df.repartition(num_cores)
            if source_df.rdd.getNumPartitions() < num_cores
            else documents_df
        )

    def fingerprint(self, *tables: str) -> str:
        """Return a fingerprint of the tables' current files so that jobs can detect reruns."""
        return files.fingerprint(self.spark, *map(self.path, tables))
