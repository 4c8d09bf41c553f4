"""Market trend queries: price changes, sales, new supply and COE premiums."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import market
from forecourt.plans.common import read_listings
from forecourt.sources.inputs import Inputs


def listing_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every price change in the scrape history with its first-seen timestamp."""
    return market.detect_price_changes(read_listings(spark, data_dir))


def brand_time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of listings observed as sold and the days to sale, by brand."""
    return market.compute_time_to_sale(read_listings(spark, data_dir))


def weekly_listing_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly new listing counts and initial asking price statistics."""
    return market.compute_weekly_supply(read_listings(spark, data_dir))


def coe_premium_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean COE premium, its change and bids per permit, by vehicle class and month."""
    return market.compute_premium_trend(Inputs(spark, data_dir).read("coe_price"))
