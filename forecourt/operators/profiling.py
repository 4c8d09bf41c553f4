"""Profile raw tables: null and distinct counts, category frequencies and cardinality estimates."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    desc,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    posexplode,
    when,
    xxhash64,
    zeroifnull,
)

from forecourt.functions.columns import quoted
from forecourt.functions.text import normalise, fill_unknown
from forecourt.operators.cleaning import is_complete
from forecourt.operators.ordering import OrderedGroups
from forecourt.session import create_local_dataframe

# Data quality checks for implausible values that the cleaning rules do not cover.
IMPLAUSIBILITY_RULES = {
    "no_price": "price <= 0",
    "price_below_refund": "price > 0 AND price < dereg_value",
    "no_mileage": "mileage <= 0",
    "no_owner": "no_of_owners < 1",
    "registered_before_made": "year(registration_date) < manufactured_year",
    "scraped_before_posted": "date(scraped_datetime) < posted_datetime",
    "updated_before_posted": "updated_datetime < posted_datetime",
}

# A HyperLogLog (HLL) sketch with 2**14 registers takes 8 KB and has a standard error below 1%.
SKETCH_BITS = 14


def _summarise_columns(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute row, null and distinct counts for columns that share a data type."""
    long_df = frame.select(
        posexplode(array(*map(quoted, columns))).alias("place", "value")
    )
    column_stats = (
        long_df.groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("total_rows"),
            F.sum(when(col("value").isNull(), col("count"))).alias("null_rows"),
            count("value").alias("distinct_values"),
        )
    )
    return column_stats.withColumn("column_name", get(lit(list(columns)), "place"))


def profile_columns(frame: DataFrame) -> DataFrame:
    """Return each column's data type and exact row, null and distinct counts.

    Columns of the same type are unpivoted to (column, value) pairs and aggregated together. This
    scans each column once and avoids the row expansion of multiple ``count_distinct`` calls.
    """
    by_type = defaultdict(list)
    for name, dtype in frame.dtypes:
        by_type[dtype].append(name)
    stats = reduce(
        DataFrame.union, (_summarise_columns(frame, cols) for cols in by_type.values())
    )
    schema_df = create_local_dataframe(
        frame.sparkSession,
        [
            (name, ordinal, dtype)
            for ordinal, (name, dtype) in enumerate(frame.dtypes, start=1)
        ],
        "column_name string, ordinal int, data_type string",
    )
    metric_columns = ("total_rows", "null_rows", "distinct_values")
    return (
        schema_df.join(stats, "column_name", "left")
        .select(
            *schema_df.columns,
            *(zeroifnull(name).alias(name) for name in metric_columns),
        )
        .withColumn("varies", col("distinct_values") > 1)
    )


def category_counts(frame: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the row count, share and frequency rank of each raw value in each column."""
    long_df = frame.select(*columns).unpivot([], None, "column_name", "value")
    counts = long_df.groupBy(
        "column_name", fill_unknown("value").alias("category")
    ).agg(count("*").alias("row_count"))
    groups = OrderedGroups.of(counts, ["column_name"], [desc("row_count"), "category"])
    ranked_df = (
        groups.with_group_values(table_rows=F.sum("row_count")).numbered("place").frame
    )
    share = col("row_count") / col("table_rows")
    return ranked_df.select(
        *counts.columns, share.alias("share"), col("place").cast("int")
    )


def find_implausible_scrapes(listings: DataFrame) -> DataFrame:
    """Return one row per listing, scrape time and ``IMPLAUSIBILITY_RULES`` match.

    ``reaches_training`` is true if any matching row passes the cleaning filters.
    """
    findings = array(
        *(when(expr(rule), name) for name, rule in IMPLAUSIBILITY_RULES.items())
    )
    passes_cleaning = is_complete(listings.columns) & col("active")
    return (
        listings.withColumn("finding", explode(array_compact(findings)))
        .groupBy("used_car_id", "scraped_datetime", "finding")
        .agg(bool_or(passes_cleaning).alias("reaches_training"))
    )


def estimate_brand_cardinalities(listings: DataFrame) -> DataFrame:
    """Estimate distinct listings and model names per brand, merging HLL sketches for the total."""
    # Hash the names because HLL sketches skip empty strings and an empty name must still count.
    name_hash = when(col("car_model").isNotNull(), xxhash64(normalise("car_model")))
    per_brand = listings.groupBy(fill_unknown("brand").alias("brand")).agg(
        count("*").alias("row_count"),
        hll_sketch_agg("used_car_id", SKETCH_BITS).alias("listings"),
        hll_sketch_agg(name_hash, SKETCH_BITS).alias("names"),
    )
    sketch_columns = ("listings", "names")
    total_df = per_brand.agg(
        lit("all").alias("scope"),
        lit("All").alias("brand"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in sketch_columns),
    )
    combined_df = total_df.unionByName(per_brand.withColumn("scope", lit("brand")))
    return combined_df.withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_columns}
    )
