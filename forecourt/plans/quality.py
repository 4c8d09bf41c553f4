"""Data quality queries on the warehouse listings before and after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import cleaning, names, profiling
from forecourt.plans.common import read_cars, read_listings
from forecourt.schemas import CATEGORIES


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type, null count and distinct count for each warehouse column."""
    return profiling.profile_columns(read_listings(spark, data_dir))


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows left after each cleaning rule, by fuel type, to show what training excludes."""
    return cleaning.funnel(read_listings(spark, data_dir), "fuel_type")


def complete_cases_with_electric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned listings, including electric cars with a null engine capacity."""
    return cleaning.clean_including_electric(read_listings(spark, data_dir))


def listing_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of the first five cleaned listings."""
    return cleaning.preview(read_listings(spark, data_dir), rows=5, columns=16)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values in the raw table's five categorical columns, reporting nulls as Unknown."""
    return profiling.category_counts(read_listings(spark, data_dir), CATEGORIES)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct listings and model names per brand in the raw table."""
    return profiling.estimate_brand_cardinalities(read_listings(spark, data_dir))


def implausible_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scrapes with inconsistent or impossible values, along with the checks they fail."""
    return profiling.find_implausible_scrapes(read_listings(spark, data_dir))


def brand_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map brand aliases to the most common spelling and flag those training treats as separate."""
    return names.find_brand_aliases(read_cars(spark, data_dir))
