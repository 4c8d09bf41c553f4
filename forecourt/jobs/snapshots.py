"""CSV snapshots for analysts: the complete listings, the cleaned table and the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from forecourt.jobs.training import SCRAPE_COLUMNS, cleaned_rows
from forecourt.models.features import FeatureSpace
from forecourt.operators.cleaning import AS_OF_YEAR, complete_rows
from forecourt.operators.embeddings import Encoder
from forecourt.sources.csv_files import read_csv, write_csv
from forecourt.sources.tables import Part
from forecourt.sources.warehouse import Warehouse

SNAPSHOTS = "snapshots"


def export_snapshots(
    warehouse: Warehouse, encoder: Encoder, as_of_year: int = AS_OF_YEAR
) -> Part:
    """Publish the ``complete``, ``cleaned`` and ``features`` snapshots as one new version.

    Each is derived from the previous one's CSV output, so analysts can reproduce it from the files.
    """
    part = warehouse.versions(SNAPSHOTS).begin()
    schemas = {}

    def export(name: str, df: DataFrame) -> DataFrame:
        write_csv(df, part.path(name))
        schemas[name] = df.schema.jsonValue()
        return read_csv(warehouse.spark, part.path(name), df.schema)

    complete_df = export("complete", complete_rows(warehouse.table("used_car").read()))
    cleaned_df = export(
        "cleaned", cleaned_rows(complete_df, encoder, as_of_year).drop(*SCRAPE_COLUMNS)
    )
    feature_space = FeatureSpace.fit(warehouse, cleaned_df)
    export(
        "features",
        feature_space.one_hot.widen(
            feature_space.apply(cleaned_df, keep=["id", "price"])
        ),
    )
    return part.publish(schemas=schemas, space=feature_space.parts)


def read_snapshot(warehouse: Warehouse, name: str) -> DataFrame:
    """Read the latest version of the named snapshot with its original schema."""
    part = warehouse.versions(SNAPSHOTS).latest()
    schema = StructType.fromJson(part.facts["schemas"][name])
    return read_csv(warehouse.spark, part.path(name), schema)
