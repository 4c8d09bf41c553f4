"""Queries for the cleaned table, the feature table and each feature engineering step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from forecourt.jobs import snapshots, training
from forecourt.models.features import (
    COMPONENT_COLUMNS,
    fit_components,
    fit_category_levels,
    to_readable_features,
)
from forecourt.operators import correlation
from forecourt.operators.components import PrincipalComponents
from forecourt.plans.common import create_warehouse, read_cars, read_encoder
from forecourt.schemas import MEASURES
from forecourt.session import create_local_dataframe, spill

WANTED_VARIANCE = 0.95
REDUNDANT_ABOVE = 0.9

# Measures the analysts drop because they are derived from other columns.
DERIVED_MEASURES = ("arf", "depreciation_per_year", "road_tax_per_year")


def cleaned_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cleaned table, including car age, days on market and the model name embedding."""
    warehouse = create_warehouse(spark, data_dir)
    encoder = read_encoder(spark, data_dir)
    return (
        training.build_cleaned_table(warehouse, encoder)
        .read()
        .drop(*training.SCRAPE_COLUMNS)
    )


def feature_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table, listing each row's active one-hot indicators in one column."""
    table = training.refresh_features(
        create_warehouse(spark, data_dir), read_encoder(spark, data_dir)
    )
    return to_readable_features(table.read()).drop(*training.SCRAPE_COLUMNS)


def exploration_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three CSV snapshots and read back the snapshot of complete listings."""
    warehouse = create_warehouse(spark, data_dir)
    snapshots.export_snapshots(warehouse, read_encoder(spark, data_dir))
    return snapshots.read_snapshot(warehouse, "complete")


def one_hot_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return the levels and one-hot indicators of the five categorical columns."""
    return fit_category_levels(
        create_warehouse(spark, data_dir), read_cars(spark, data_dir)
    ).read()


def standard_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the measures to zero mean and unit variance using the saved scaler."""
    cars = spill(read_cars(spark, data_dir).select("id", "scraped_datetime", *MEASURES))
    pca = PrincipalComponents.from_dict(
        fit_components(create_warehouse(spark, data_dir), cars).facts
    )
    return pca.scaler.apply(cars, prefix="z_").drop(*MEASURES)


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save the PCA, then read back its scaling and the top seven components' loadings."""
    artifact = fit_components(
        create_warehouse(spark, data_dir), read_cars(spark, data_dir)
    )
    pca = PrincipalComponents.from_dict(artifact.facts)
    top_components = pca.loadings[: len(COMPONENT_COLUMNS)] if pca.rows else []
    rows = [
        (component_no, *values)
        for component_no, loadings in enumerate(top_components, start=1)
        for values in zip(pca.scaler.columns, pca.scaler.mean, pca.scaler.std, loadings)
    ]
    schema = "component int, measure string, mean double, std double, loading double"
    return create_local_dataframe(spark, rows, schema)


def pca_scree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute explained variance per principal component and flag those needed to reach 95%."""
    rows = PrincipalComponents.fit(read_cars(spark, data_dir), MEASURES).scree(
        WANTED_VARIANCE
    )
    schema = (
        "component int, variance_ratio double, cumulative_ratio double, chosen boolean"
    )
    return create_local_dataframe(spark, rows, schema)


def spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Spearman correlations among owner count and the non-derived measures."""
    columns = [name for name in MEASURES if name not in DERIVED_MEASURES]
    return correlation.compute_spearman_matrix(
        read_cars(spark, data_dir), [*columns, "no_of_owners"]
    )


def correlated_measure_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare measures dropped by the correlation threshold with the analysts' fixed list."""
    redundancy_df = correlation.find_redundant_measures(
        read_cars(spark, data_dir), MEASURES, REDUNDANT_ABOVE
    )
    is_derived = col("measure").isin(*DERIVED_MEASURES).alias("dropped_by_list")
    return redundancy_df.select(
        "measure", "closest", "correlation", is_derived, "dropped_by_threshold"
    )
