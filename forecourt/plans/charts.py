"""Chart datasets computed directly from the scrape history, plus the full dashboard refresh."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.jobs.dashboard import refresh_dashboard
from forecourt.jobs.training import build_cleaned_table
from forecourt.operators import charts, names
from forecourt.operators.embeddings import with_name_embedding
from forecourt.plans.common import create_warehouse, read_cars, read_encoder
from forecourt.schemas import MEASURES


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard datasets from one snapshot and return their row counts."""
    warehouse = create_warehouse(spark, data_dir)
    build_cleaned_table(warehouse, read_encoder(spark, data_dir))
    return refresh_dashboard(warehouse)


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price histograms on linear and log scales."""
    return charts.price_histogram(read_cars(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a car age histogram with about one bin per year."""
    return charts.age_histogram(read_cars(spark, data_dir))


def mileage_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of mileage up to 300,000 km on linear and log scales."""
    return charts.mileage_histogram(read_cars(spark, data_dir))


def dereg_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of deregistration values up to the 99th percentile."""
    return charts.dereg_histogram(read_cars(spark, data_dir))


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms for all 13 continuous measures."""
    return charts.measure_histograms(read_cars(spark, data_dir))


def measure_densities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate density curves for price and the continuous measures."""
    return charts.measure_densities(read_cars(spark, data_dir))


def brand_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's ordered brand options with the normalised keys used in training."""
    return names.brand_spellings(read_cars(spark, data_dir))


def price_scatter_sample(
    spark: SparkSession,
    data_dir: str,
    brands: Sequence[str] | None = charts.SELECTED_BRANDS,
) -> DataFrame:
    """Uniformly sample 1,000 cars from the selected brands for the scatter plots."""
    return charts.price_scatter_sample(read_cars(spark, data_dir), brands)


def price_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2D histograms of price against mileage, engine size and age over all cars."""
    return charts.price_scatter_grid(read_cars(spark, data_dir))


def price_trend_lines(
    spark: SparkSession,
    data_dir: str,
    brands: Sequence[str] | None = charts.SELECTED_BRANDS,
) -> DataFrame:
    """Average price by engine size and age, and depreciation by age, for all/selected brands."""
    return charts.price_trend_lines(read_cars(spark, data_dir), brands)


def top_brand_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plots for the top 15 brands by listing count, ranked by median."""
    return charts.top_brand_price_boxes(read_cars(spark, data_dir))


def fuel_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plots by fuel type."""
    return charts.fuel_price_boxes(read_cars(spark, data_dir))


def exploration_price_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price box plots by owner count, by brand and for 15 selected brands."""
    return charts.exploration_price_boxes(read_cars(spark, data_dir))


def vehicle_type_price_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute price violin plots (density curve and inner box plot) by vehicle type."""
    return charts.vehicle_type_price_violins(read_cars(spark, data_dir))


def owner_price_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute violin plots by owner count for prices up to the 95th percentile."""
    return charts.owner_price_violins(read_cars(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars priced outside the whiskers for their vehicle type, as outlier points."""
    return charts.price_outliers(read_cars(spark, data_dir))


def owner_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cars priced outside the violin whiskers for their owner count, as outlier points."""
    return charts.owner_price_outliers(read_cars(spark, data_dir))


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations among price, the continuous measures and the name embedding."""
    cars = read_cars(spark, data_dir).select("car_model", "price", *MEASURES)
    return charts.correlation_heatmap(
        with_name_embedding(cars, read_encoder(spark, data_dir))
    )


def top_brand_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten brands by listing count."""
    return charts.top_brand_counts(read_cars(spark, data_dir))


def color_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of the six most common colours, grouping the rest as Others."""
    return charts.color_shares(read_cars(spark, data_dir))


def approx_brand_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles per brand in a single pass, without sorting."""
    return charts.approximate_price_quartiles(read_cars(spark, data_dir), "brand")


def approx_percentile_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the charts' outlier thresholds and count the cars within each."""
    return charts.approximate_caps(read_cars(spark, data_dir))
