"""Clean the scrape history into the cars dataset: its distinct, complete and active rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    expr,
    lit,
    nanvl,
    when,
)

from forecourt.functions.columns import numeric_columns, quoted, row_hash_columns
from forecourt.functions.text import fill_unknown
from forecourt.operators.incremental import get_latest_scrapes
from forecourt.operators.ordering import get_top_n
from forecourt.operators.repeats import deduplicate_by_key
from forecourt.schemas import CATEGORIES, MEASURES, MONEY, USED_CAR

# Default reference year for computing a car's age.
AS_OF_YEAR = 2025


def is_complete(columns: Iterable[str]) -> Column:
    """Build a no-nulls predicate that, unlike ``dropna``, is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def complete_rows(
    listings_df: DataFrame, nullable_when: Mapping[str, Column] | None = None
) -> DataFrame:
    """Drop rows with nulls, except where the column's ``nullable_when`` condition allows them."""
    nullable_when = nullable_when or {}
    complete_df = listings_df.where(
        is_complete(name for name in listings_df.columns if name not in nullable_when)
    )
    for name, null_allowed in nullable_when.items():
        complete_df = complete_df.where(col(name).isNotNull() | null_allowed)
    return complete_df


def car_age(as_of_year: int) -> Column:
    """Return the number of years since manufacture."""
    return lit(as_of_year) - col("manufactured_year")


def days_on_market(observed_at_col: str) -> Column:
    """Return the days from posting to observation; negative if observed before the posting date."""
    return datediff(col(observed_at_col).cast("date"), "posted_datetime").cast("long")


def cars(listings_df: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Return distinct, complete, active rows with ``id``, money as double, age and days on market.

    Rows are deduplicated by id and a 128-bit hash of all columns, so the shuffle carries only the
    columns used downstream rather than all 27. Including the hash in the shuffle key also avoids
    skew from frequently scraped listings.
    """
    money_cols = {
        f.name: col(f.name).cast("double") for f in USED_CAR if f.dataType == MONEY
    }
    age_cols = {
        "car_age": car_age(as_of_year),
        "days_on_market": days_on_market("scraped_datetime"),
    }
    active_df = (
        complete_rows(listings_df)
        .where("active")
        .select("*", *row_hash_columns(USED_CAR.names))
        .withColumns({**money_cols, **age_cols})
        .withColumnRenamed("used_car_id", "id")
        .drop("listing_url", "active")
    )
    return deduplicate_by_key(active_df, ["id", "digest", "second_digest"]).drop(
        "second_digest"
    )


@dataclass(frozen=True)
class Selection:
    """Options for selecting training data; by default, all scrapes are used as stored."""

    latest_rows: bool = False
    electric_cars: bool = False
    merged_brands: bool = False

    def rows(self, listings_df: DataFrame) -> DataFrame:
        """Optionally keep each listing's latest row and fill null EV engine capacities with 0."""
        if self.latest_rows:
            listings_df = get_latest_scrapes(listings_df)
        if self.electric_cars:
            capacity = coalesce(
                "engine_capacity_cc", when(col("fuel_type") == "Electric", 0)
            )
            listings_df = listings_df.withColumn("engine_capacity_cc", capacity)
        return listings_df


def clean_including_electric(listings_df: DataFrame) -> DataFrame:
    """Return distinct, complete, active rows, allowing a null engine capacity for electric cars."""
    complete_df = complete_rows(
        listings_df, {"engine_capacity_cc": col("fuel_type") == "Electric"}
    )
    return complete_df.where("active").distinct().drop("listing_url", "active")


def preview(listings_df: DataFrame, rows: int, columns: int) -> DataFrame:
    """Return the row number and leading columns of the first clean rows, sorted by all columns."""
    active_df = complete_rows(listings_df).where("active")
    first_ids_df = (
        active_df.select("used_car_id").distinct().orderBy("used_car_id").limit(rows)
    )
    candidates_df = active_df.join(
        broadcast(first_ids_df), "used_car_id", "left_semi"
    ).distinct()
    return get_top_n(candidates_df, rows, listings_df.columns).select(
        "place", *listings_df.columns[:columns]
    )


def funnel(listings_df: DataFrame, group_col: str) -> DataFrame:
    """Count the rows remaining in each group after each cleaning rule, in a single table scan."""
    complete = col("complete")
    dedup_keys = ("used_car_id", "digest", "second_digest")
    row_counts_df = (
        listings_df.select("*", *row_hash_columns(listings_df.columns))
        .withColumn("complete", is_complete(listings_df.columns))
        .groupBy(
            fill_unknown(group_col).alias(group_col),
            "complete",
            (complete & col("active")).alias("kept"),
            *(when(complete, col(name)).alias(name) for name in dedup_keys),
        )
        .count()
    )
    stage_counts = {
        "stored_rows": F.sum("count"),
        "complete_rows": F.sum(when(complete, col("count")).otherwise(0)),
        "distinct_rows": count_if(complete),
        "active_rows": count_if("kept"),
    }
    per_listing_df = row_counts_df.groupBy(group_col, "used_car_id").agg(
        *(count_expr.alias(name) for name, count_expr in stage_counts.items())
    )
    per_group_df = per_listing_df.groupBy(group_col).agg(
        *(F.sum(name).alias(name) for name in stage_counts),
        count_if(col("active_rows") > 0).alias("listings"),
    )
    return per_group_df.withColumn(
        "kept_share", col("active_rows") / col("stored_rows")
    )


def coerce_for_charts(df: DataFrame) -> DataFrame:
    """Cast measures stored as text to double and fill missing categories with Unknown."""
    non_numeric_cols = set(df.columns) - set(numeric_columns(df))
    measure_cols = [
        name
        for name in ("price", "no_of_owners", *MEASURES)
        if name in non_numeric_cols
    ]
    category_cols = [name for name in CATEGORIES if name in df.columns]
    return df.withColumns(
        {name: nanvl(col(name).try_cast("double"), lit(None)) for name in measure_cols}
        | {name: fill_unknown(col(name).cast("string")) for name in category_cols}
    )
