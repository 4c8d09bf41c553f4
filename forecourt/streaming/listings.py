"""Streaming queries over scraped listings: deduplication, current state and price trends."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct, unix_seconds, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators import cleaning
from forecourt.operators.incremental import (
    filter_by_key_ranges,
    get_latest_per_key,
    get_latest_scrapes,
    filter_new_rows,
)
from forecourt.operators.repeats import deduplicate_within_batches
from forecourt.schemas import USED_CAR
from forecourt.session import spill
from forecourt.sources.tables import AppendTable, UpsertTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import start

DEDUPLICATED_LISTINGS = "first_sightings"
LIVE_STATES = "live_listing_states"
PRICE_TREND = "live_price_trend"

DEDUP_RETENTION = timedelta(days=14)


def _sort_by_id(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange("used_car_id").sortWithinPartitions("used_car_id")


def keep_first_sightings(
    scrapes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append one row per listing to ``DEDUPLICATED_LISTINGS``, with 14 days of streaming state.

    Stateful deduplication drops recent duplicates. It would also drop rows behind the watermark
    and cannot handle null event times, so those rows bypass it. The remaining rows are checked
    against the table to catch duplicates that were evicted from the state or never entered it.
    Compaction sorts the table by id, so this check reads only the id ranges present in the batch.
    """
    root = warehouse.path("tables", DEDUPLICATED_LISTINGS)
    table = AppendTable(warehouse.spark, root, arrange=_sort_by_id)
    events = scrapes.withColumn("event_time", col("scraped_datetime").cast("timestamp"))
    deduplicated = (
        deduplicate_within_batches(
            events.where(col("event_time").isNotNull()), ["used_car_id"]
        )
        .withWatermark("event_time", f"{DEDUP_RETENTION.days} days")
        .dropDuplicatesWithinWatermark(["used_car_id"])
    )
    combined = deduplicated.withColumn("through_state", lit(True)).unionByName(
        events.withColumn("through_state", lit(False))
    )
    event_seconds = unix_seconds("event_time")

    def write_batch(batch_df: DataFrame, label: str) -> None:
        table_exists = table.batches.exists()
        # Spark's watermark starts at 0 and never exceeds this stored watermark.
        watermark = table.batches.latest().facts["watermark"] if table_exists else 0
        observation = Observation()
        candidates = spill(
            batch_df.observe(
                observation, zeroifnull(F.max(event_seconds)).alias("newest")
            )
            .where(
                col("through_state")
                | event_seconds.isNull()
                | (event_seconds <= watermark)
            )
            .select(*USED_CAR.names)
        )
        new_listings = get_latest_scrapes(candidates)
        if table_exists:
            existing_in_range = filter_by_key_ranges(
                table.read(), candidates, "used_car_id"
            )
            new_listings = filter_new_rows(
                new_listings, existing_in_range, "used_car_id"
            )
        next_watermark = max(
            watermark, observation.get["newest"] - DEDUP_RETENTION.total_seconds()
        )
        table.append(new_listings, label, watermark=next_watermark)

    return start(combined, write_batch, warehouse, DEDUPLICATED_LISTINGS, every)


def _running_aggregate_table(
    warehouse: Warehouse, name: str, keys: list[str], count_col: str
) -> UpsertTable:
    """Return a table of running aggregates that keeps the row with the highest count per key."""
    root = warehouse.path("tables", name)
    return UpsertTable(
        warehouse.spark, root, lambda rows: get_latest_per_key(rows, keys, [count_col])
    )


def listing_state_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table of each listing's scrape count, time range, and latest price and status."""
    return _running_aggregate_table(warehouse, LIVE_STATES, ["used_car_id"], "scrapes")


def track_listing_states(
    scrapes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the listings changed by each batch. There is no watermark, so late rows are kept."""
    latest = F.max(struct("scraped_datetime", "price", "active"))
    states = scrapes.groupBy("used_car_id").agg(
        count("*").alias("scrapes"),
        F.min("scraped_datetime").alias("first_scraped"),
        latest["scraped_datetime"].alias("last_scraped"),
        latest["price"].alias("price"),
        latest["active"].alias("active"),
    )
    write_batch = listing_state_table(warehouse).upsert
    return start(
        states, write_batch, warehouse, LIVE_STATES, every, output_mode="update"
    )


def price_trend_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table of car count, mean price and mean depreciation by brand and age."""
    return _running_aggregate_table(
        warehouse, PRICE_TREND, ["brand", "car_age"], "cars"
    )


def track_price_trend(
    scrapes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    as_of_year: int = cleaning.AS_OF_YEAR,
) -> StreamingQuery:
    """Upsert the groups changed by each batch; the state holds a 24-byte key per car."""
    trend = (
        cleaning.cars(scrapes, as_of_year)
        .groupBy("brand", "car_age")
        .agg(
            count("*").alias("cars"),
            avg("price").alias("mean_price"),
            avg("depreciation_per_year").alias("mean_depreciation"),
        )
    )
    write_batch = price_trend_table(warehouse).upsert
    return start(
        trend, write_batch, warehouse, PRICE_TREND, every, output_mode="update"
    )
