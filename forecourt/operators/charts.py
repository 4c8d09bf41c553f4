"""Chart datasets. Each one is computed from the cars DataFrame and is ready to plot."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    log10,
    percentile_approx,
    row_number,
    struct,
    when,
)

from forecourt.functions.columns import columns_starting_with
from forecourt.operators import correlation, sampling
from forecourt.operators.distributions import (
    QUARTILES,
    Distribution,
    bin_index,
    bin_lower_edge,
    outlier_bounds,
)
from forecourt.operators.ordering import get_top_n
from forecourt.schemas import MEASURES
from forecourt.session import checkpoint, join_lookup, spill

BINS = 50
CURVE_POINTS = 128
SCATTER_POINTS = 1000
TOP_BRANDS = 15

# Upper thresholds for excluding outliers from the charts.
MILEAGE_CAP = 300_000
QUANTILE_CAPS = {"price": 0.95, "dereg_value": 0.99}

# The dashboard filter's default brands, and the brands compared in exploratory analysis.
SELECTED_BRANDS = ("TORVANE", "HOKUMI", "K.V.R.")
STUDIED_BRANDS = (
    "TORVANE",
    "HOKUMI",
    "MARVEX OLT",
    "K.V.R.",
    "NEZURI",
    "QUENDRA",
    "ULMECK",
    "DAESORA",
    "WEXHOLLO",
    "JINVO",
    "SABRITH",
    "YORUMI",
    "ZHENVU",
    "PELLORIN",
    "FERRUZZO",
)

# Approximate quantiles have a relative rank error of at most 1/10,000.
SKETCH_ACCURACY = 10_000


def brand_filter(brands: Sequence[str] | None) -> Column:
    """Return a predicate for the given brands; ``All`` or an empty selection matches every car."""
    return lit(True) if not brands or "All" in brands else col("brand").isin(*brands)


def _explode_entries(
    label_col: str, entries: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Explode each row into one row per entry, so several charts share a single scan."""
    structs = [
        struct(
            lit(name).alias(label_col),
            *(value.alias(key) for key, value in fields.items()),
        )
        for name, fields in entries.items()
    ]
    return inline(array(*structs))


def _measure_distributions(cars: DataFrame, measures: Sequence[str]) -> Distribution:
    return Distribution.of_each(cars, {name: col(name) for name in measures}, "measure")


def price_histogram(cars: DataFrame) -> DataFrame:
    """Compute price histograms on a linear scale and, for positive prices, a log10 scale."""
    axes = {"linear": col("price"), "log10": log10("price")}
    return Distribution.of_each(cars, axes, "axis").histogram(BINS)


def age_histogram(cars: DataFrame) -> DataFrame:
    """Compute an age histogram whose bin count is the maximum age in years."""
    return (
        _measure_distributions(cars, ["car_age"])
        .histogram(greatest("high", lit(1)))
        .drop("measure")
    )


def mileage_histogram(cars: DataFrame, cap: int = MILEAGE_CAP) -> DataFrame:
    """Compute histograms of ``mileage`` and ``log10(mileage + 1)`` for mileages up to ``cap``."""
    mileage = col("mileage")
    axes = {"linear": mileage, "log10": when(mileage >= 0, log10(mileage + 1))}
    return Distribution.of_each(cars.where(mileage <= cap), axes, "axis").histogram(
        BINS
    )


def dereg_histogram(cars: DataFrame) -> DataFrame:
    """Bin deregistration values up to their 99th percentile, which is returned as ``cap``."""
    distribution = _measure_distributions(cars, ["dereg_value"])
    cap = distribution.quantile(QUANTILE_CAPS["dereg_value"])
    bins = distribution.at_most(cap).histogram(BINS).drop("measure")
    return bins.withColumn("cap", lit(cap).cast("double"))


def measure_histograms(cars: DataFrame) -> DataFrame:
    """Compute a histogram for each continuous measure."""
    return _measure_distributions(cars, MEASURES).histogram(BINS)


def measure_densities(cars: DataFrame) -> DataFrame:
    """Compute density curves to overlay on the histograms, omitting constant measures."""
    return (
        _measure_distributions(cars, ["price", *MEASURES])
        .densities(CURVE_POINTS)
        .dropna()
    )


def price_scatter_sample(
    cars: DataFrame,
    brands: Sequence[str] | None = SELECTED_BRANDS,
    num_points: int = SCATTER_POINTS,
) -> DataFrame:
    """Return a deterministic uniform sample of the selected brands' cars, with tooltip columns."""
    selected = cars.where(brand_filter(brands))
    return sampling.sample(
        selected, num_points, ["id", "digest"], out_of=selected.count()
    ).select(
        "id",
        "scraped_datetime",
        "brand",
        "vehicle_type",
        "mileage",
        "engine_capacity_cc",
        "power",
        "car_age",
        "price",
    )


def price_scatter_grid(cars: DataFrame) -> DataFrame:
    """Compute 2D histograms of price against mileage, engine size and age, over all cars."""
    measures = ("mileage", "engine_capacity_cc", "car_age")
    points = spill(
        cars.select(*(col(name).cast("double") for name in (*measures, "price")))
    )
    bounds = points.agg(
        *(array(F.min(name), F.max(name)).alias(name) for name in points.columns)
    ).first()

    def build_bin_cols(name: str, axis: str) -> dict[str, Column]:
        bin_spec = (*(lit(bound).cast("double") for bound in bounds[name]), lit(BINS))
        index = bin_index(col(name), *bin_spec)
        return {f"{axis}_bin": index, f"{axis}_start": bin_lower_edge(index, *bin_spec)}

    cells = {
        name: build_bin_cols(name, "x") | build_bin_cols("price", "y")
        for name in measures
    }
    return (
        points.select(_explode_entries("measure", cells))
        .groupBy("measure", "x_bin", "y_bin", "x_start", "y_start")
        .agg(count("*").alias("cars"))
    )


def price_trend_lines(
    cars: DataFrame, brands: Sequence[str] | None = SELECTED_BRANDS
) -> DataFrame:
    """Compute mean price by engine size and by age, and mean depreciation by age.

    Each trend is returned both for all cars and for the selected brands.
    """
    charts = {
        "price_by_engine": {"x": col("engine_capacity_cc"), "value": col("price")},
        "price_by_age": {"x": col("car_age"), "value": col("price")},
        "depreciation_by_age": {
            "x": col("car_age"),
            "value": col("depreciation_per_year"),
        },
    }
    selections = when(brand_filter(brands), lit(["All", "Selected"])).otherwise(
        lit(["All"])
    )
    return (
        cars.withColumn("selection", explode(selections))
        .select("selection", _explode_entries("chart", charts))
        .dropna()
        .groupBy("selection", "chart", "x")
        .agg(count("*").alias("cars"), avg("value").alias("mean_value"))
    )


def price_box_plots(cars: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute price box plot statistics for each group."""
    return Distribution.of(cars, "price", group_cols).boxes().drop("mean")


def top_brand_price_boxes(cars: DataFrame, brands: int = TOP_BRANDS) -> DataFrame:
    """Compute price box plots for the most listed brands, ranked by descending median."""
    top_brands = (
        price_box_plots(cars, ["brand"]).orderBy(desc("cars"), "brand").limit(brands)
    )
    rank = row_number().over(Window.orderBy(desc("median"), "brand"))
    return top_brands.select("brand", rank.alias("place"), *top_brands.columns[1:])


def fuel_price_boxes(cars: DataFrame) -> DataFrame:
    """Compute price box plot statistics for each fuel type."""
    return price_box_plots(cars, ["fuel_type"])


def exploration_price_boxes(
    cars: DataFrame, brands: Sequence[str] = STUDIED_BRANDS
) -> DataFrame:
    """Compute price box plots by owner count, by brand, and for ``brands`` as chart ``selected``."""
    groups = {
        "owners": {"label": col("no_of_owners").cast("string")},
        "brand": {"label": col("brand")},
    }
    labelled = cars.select(_explode_entries("chart", groups), "price")
    is_selected = (col("chart") == "brand") & col("label").isin(*brands)
    charts = when(is_selected, lit(["brand", "selected"])).otherwise(array("chart"))
    return price_box_plots(labelled, ["chart", "label"]).withColumn(
        "chart", explode(charts)
    )


def _violin_plots(prices: Distribution) -> DataFrame:
    return prices.densities(CURVE_POINTS).join(prices.boxes(), list(prices.by))


def vehicle_type_price_violins(cars: DataFrame) -> DataFrame:
    """Compute the price density and inner box plot of a violin plot for each vehicle type."""
    return _violin_plots(Distribution.of(cars, "price", ["vehicle_type"])).drop("mean")


def owner_price_violins(cars: DataFrame) -> DataFrame:
    """Compute price violin plots by owner count, with quartiles and mean.

    Prices above the overall 95th percentile are excluded.
    """
    prices = Distribution.of(cars, "price", ["no_of_owners"])
    cap = prices.pooled().quantile(QUANTILE_CAPS["price"])
    owner_count = col("no_of_owners").cast("long").cast("string")
    return _violin_plots(prices.at_most(cap)).select(
        "no_of_owners",
        "point_no",
        concat(owner_count, lit(" Owners")).alias("label"),
        "x",
        "density",
        "cars",
        col("mean").alias("mean_price"),
        *QUARTILES,
    )


def _find_iqr_outliers(points: DataFrame, prices: Distribution) -> DataFrame:
    lower_fence, upper_fence = outlier_bounds()
    is_low_outlier = col("price") < lower_fence
    return (
        join_lookup(points, prices.quantiles(QUARTILES), prices.by)
        .where(~col("price").between(lower_fence, upper_fence))
        .select(
            *points.columns,
            when(is_low_outlier, "low").otherwise("high").alias("side"),
            when(is_low_outlier, lower_fence).otherwise(upper_fence).alias("fence"),
        )
    )


def price_outliers(cars: DataFrame) -> DataFrame:
    """Return cars priced outside their vehicle type's IQR fences, with the fence crossed."""
    points = spill(cars.select("id", "scraped_datetime", "vehicle_type", "price"))
    return _find_iqr_outliers(
        points, Distribution.of(points, "price", ["vehicle_type"])
    )


def owner_price_outliers(cars: DataFrame) -> DataFrame:
    """Return IQR outliers by owner count, among cars priced up to the overall 95th percentile."""
    points = spill(cars.select("id", "scraped_datetime", "no_of_owners", "price"))
    prices = Distribution.of(points, "price", ["no_of_owners"])
    cap = prices.pooled().quantile(QUANTILE_CAPS["price"])
    return _find_iqr_outliers(
        points.where(col("price") <= lit(cap)), prices.at_most(cap)
    )


def correlation_heatmap(cleaned: DataFrame) -> DataFrame:
    """Compute Pearson correlations among non-constant price, measure and name embedding columns."""
    columns = ["price", *MEASURES, *columns_starting_with(cleaned, "embedding_")]
    return correlation.compute_pearson_matrix(cleaned, columns).dropna()


def _counts(cars: DataFrame, column: str) -> DataFrame:
    return cars.groupBy(column).agg(count("*").alias("cars"))


def top_brand_counts(cars: DataFrame, brands: int = 10) -> DataFrame:
    """Return the top brands by listing count."""
    top_brands = get_top_n(_counts(cars, "brand"), brands, [desc("cars"), "brand"])
    return top_brands.select("brand", "place", "cars")


def color_shares(cars: DataFrame, named: int = 6) -> DataFrame:
    """Compute the shares of the ``named`` most common colours, grouping the rest as ``Others``."""
    counts = checkpoint(_counts(cars, "color"))
    top_colors = [
        row.color for row in counts.orderBy(desc("cars"), "color").head(named)
    ]
    color_label = when(col("color").isin(top_colors), col("color")).otherwise("Others")
    totals = counts.groupBy(color_label.alias("color")).agg(F.sum("cars").alias("cars"))
    return totals.withColumn(
        "share", col("cars") / F.sum("cars").over(Window.partitionBy())
    )


def approximate_price_quartiles(cars: DataFrame, group_col: str) -> DataFrame:
    """Compute the exact minimum and maximum price and approximate quartiles for each group.

    Each task shuffles only one quantile sketch per group.
    """
    quartiles = percentile_approx("price", list(QUARTILES.values()), SKETCH_ACCURACY)
    return cars.groupBy(group_col).agg(
        count("*").alias("cars"),
        F.min("price").alias("min_price"),
        *(quartiles[index].alias(name) for index, name in enumerate(QUARTILES)),
        F.max("price").alias("max_price"),
    )


def approximate_caps(cars: DataFrame) -> DataFrame:
    """Approximate the charts' quantile caps, with the exact count of cars at or below each cap."""
    values = spill(cars.select(*QUANTILE_CAPS))
    caps = values.agg(
        *(
            percentile_approx(name, p, SKETCH_ACCURACY)
            for name, p in QUANTILE_CAPS.items()
        )
    ).first()
    entries = {
        name: {
            "p": lit(p),
            "cars": count("*"),
            "cap": lit(cap).cast("double"),
            "kept_cars": count_if(col(name) <= lit(cap)),
        }
        for (name, p), cap in zip(QUANTILE_CAPS.items(), caps)
    }
    return values.select(_explode_entries("measure", entries)).where("cars > 0")
