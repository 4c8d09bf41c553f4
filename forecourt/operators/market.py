"""Market trends derived from the scrape history and COE bidding results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lag,
    last,
    struct,
    substring,
    trunc,
    try_divide,
    when,
)

from forecourt.functions.text import normalise, fill_unknown, strip
from forecourt.operators.distributions import QUARTILES, Distribution
from forecourt.operators.incremental import get_latest_per_key
from forecourt.session import spill


def _filter_priced_scrapes(listings: DataFrame) -> DataFrame:
    """Keep scrapes with a timestamp and a positive price; 0 means that no price was listed."""
    return listings.where(col("scraped_datetime").isNotNull() & (col("price") > 0))


def detect_price_changes(listings: DataFrame) -> DataFrame:
    """Return one row per scrape whose price differs from the listing's previous scrape.

    Partitioning the window by listing alone would send a hot key to one task. Instead, scrapes are
    compared within each minute, and only each minute's first scrape is compared across minutes.
    """
    scraped_at = col("scraped_datetime")
    price = col("price")
    old_price = col("old_price")
    within_minute = Window.partitionBy("used_car_id", "minute").orderBy(scraped_at)
    whole_minute = within_minute.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    minute_salt = when(col("before").isNotNull(), col("minute"))
    across_minutes = Window.partitionBy("used_car_id", minute_salt).orderBy(scraped_at)
    return (
        _filter_priced_scrapes(listings)
        .groupBy("used_car_id", scraped_at)
        .agg(F.max(price.cast("double")).alias("price"))
        .withColumn(
            "minute", substring(scraped_at.cast("string"), 1, len("YYYY-MM-DD HH:MM"))
        )
        .withColumn("before", lag(price).over(within_minute))
        .withColumn("closing", last(price).over(whole_minute))
        .withColumn(
            "old_price", coalesce("before", lag("closing").over(across_minutes))
        )
        .where(price != old_price)
        .select(
            "used_car_id",
            scraped_at.alias("seen_at"),
            old_price,
            price.alias("new_price"),
            (price / old_price - 1).alias("change"),
        )
    )


def _latest_non_null(column: str) -> Column:
    non_null = when(col(column).isNotNull(), struct("scraped_datetime", column))
    return F.max(non_null)[column]


def compute_time_to_sale(listings: DataFrame) -> DataFrame:
    """Compute sold listing counts and days-to-sale quartiles per normalised brand.

    Days to sale run from a listing's posting date to the first scrape that shows it as inactive.
    """
    sold_date = F.min(when(~col("active"), col("scraped_datetime"))).cast("date")
    outcomes = spill(
        listings.groupBy("used_car_id").agg(
            normalise(fill_unknown(_latest_non_null("brand"))).alias("brand"),
            (count_if(~col("active")) > 0).alias("sold"),
            datediff(sold_date, F.min("posted_datetime")).alias("days"),
        )
    )
    counts = outcomes.groupBy("brand").agg(
        count("*").alias("listings"),
        count_if("sold").alias("sold"),
        avg(col("sold").cast("int")).alias("sold_share"),
    )
    days_to_sale = Distribution.of(outcomes.where("days >= 0"), "days", ["brand"])
    quartiles = days_to_sale.quantiles(
        {f"{name}_days": prob for name, prob in QUARTILES.items()}
    )
    return counts.join(quartiles, "brand", "left")


def compute_weekly_supply(listings: DataFrame) -> DataFrame:
    """Aggregate new listings and their initial asking prices by week of first posting.

    Weeks start on Monday. Listings that never have a posting date are counted under a null week.
    Those that never have a price are counted too, but excluded from the mean and quartiles.
    """
    scraped_at = col("scraped_datetime")
    price = col("price")
    first_priced = F.min(
        when(price > 0, struct(scraped_at.isNull(), scraped_at, price))
    )
    new_listings = spill(
        listings.groupBy("used_car_id").agg(
            trunc(F.min("posted_datetime"), "week").alias("week"),
            first_priced["price"].alias("price"),
        )
    ).withColumn("week_name", fill_unknown(col("week").cast("string")))
    counts = new_listings.groupBy("week", "week_name").agg(
        count("*").alias("listings"), avg(price.cast("double")).alias("mean_price")
    )
    quartiles = Distribution.of(new_listings, "price", ["week_name"]).quantiles(
        QUARTILES
    )
    return counts.join(quartiles, "week_name", "left").drop("week_name")


def compute_premium_trend(coe_results: DataFrame) -> DataFrame:
    """Compute the mean premium, its change, and bids per permit for each vehicle class and month.

    Results are deduplicated by ``coe_id``, keeping the latest load. ``change`` is relative to the
    previous calendar month, and is null if that month has no premium.
    """
    has_counts = col("quota").isNotNull() & col("bids_received").isNotNull()
    bids, permits = (
        F.sum(when(has_counts, col(name).cast("double")))
        for name in ("bids_received", "quota")
    )
    monthly = (
        get_latest_per_key(coe_results, ["coe_id"], ["timestamp"])
        .dropna(subset=["vehicle_class", "month"])
        .groupBy(strip("vehicle_class").alias("vehicle_class"), "month")
        .agg(
            count("*").alias("biddings"),
            avg("premium").alias("mean_premium"),
            try_divide(bids, permits).alias("bids_per_permit"),
        )
    )
    # Each class has one row per month at this point, so the window partitions stay small.
    class_window = Window.partitionBy("vehicle_class").orderBy("month")
    is_consecutive = lag("month").over(class_window) == add_months("month", -1)
    previous_premium = when(is_consecutive, lag("mean_premium").over(class_window))
    return monthly.withColumn(
        "change", try_divide("mean_premium", previous_premium) - 1
    )
