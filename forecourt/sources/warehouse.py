"""The warehouse: the directory layout of all job outputs under a single root."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from forecourt.schemas import WAREHOUSE_TABLES
from forecourt.session import new_scratch_path
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import AppendTable, VersionedDataset


@dataclass(frozen=True)
class Warehouse:
    """Tables, quarantine tables, fitted values, models and reports under one root."""

    spark: SparkSession
    root: str

    @classmethod
    def working_copy(cls, inputs: Inputs, *table_names: str) -> Warehouse:
        """Create a warehouse in the shared scratch directory, seeded with the given input tables.

        The input files are read in place, so no data is copied or modified.
        """
        warehouse = cls(inputs.spark, new_scratch_path(inputs.spark, "warehouse"))
        for name in table_names:
            warehouse.table(name).adopt(inputs.path(name))
        return warehouse

    def path(self, *components: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([str(self.root).rstrip("/"), *components])

    def table(self, name: str) -> AppendTable:
        """Return an append-only table that enforces its declared schema, if any."""
        return AppendTable(
            self.spark, self.path("tables", name), WAREHOUSE_TABLES.get(name)
        )

    def quarantine(self, name: str) -> AppendTable:
        """Return the quarantine table for a job's rejected inputs and rejection reasons."""
        return AppendTable(self.spark, self.path("quarantine", name))

    def versions(self, *components: str) -> VersionedDataset:
        """Return the versioned dataset for a derived table, model or report replaced each run."""
        return VersionedDataset(self.spark, self.path(*components))

    def create_missing_tables(self) -> list[str]:
        """Create any missing declared tables as empty tables and return their names."""
        return [name for name in WAREHOUSE_TABLES if self.table(name).create()]
