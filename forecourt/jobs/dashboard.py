"""Publish all dashboard chart feeds from a single version of the cleaned table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from forecourt.jobs.training import CLEANED
from forecourt.operators import charts, cleaning, names, one_hot
from forecourt.schemas import CATEGORIES
from forecourt.session import map_concurrently, create_local_dataframe
from forecourt.sources.warehouse import Warehouse


def feeds(
    brands: Sequence[str] | None = charts.SELECTED_BRANDS,
    top_brands: int = charts.TOP_BRANDS,
) -> dict[str, Callable[[DataFrame], DataFrame]]:
    """Return the feed builders by name, given a brand filter and the box plot's brand count."""
    return {
        "price_histogram": charts.price_histogram,
        "age_histogram": charts.age_histogram,
        "mileage_histogram": charts.mileage_histogram,
        "dereg_histogram": charts.dereg_histogram,
        "brand_options": names.brand_spellings,
        "price_scatter_grid": charts.price_scatter_grid,
        "price_trend_lines": partial(charts.price_trend_lines, brands=brands),
        "top_brand_price_boxes": partial(
            charts.top_brand_price_boxes, brands=top_brands
        ),
        "fuel_price_boxes": charts.fuel_price_boxes,
        "vehicle_type_price_violins": charts.vehicle_type_price_violins,
        "owner_price_violins": charts.owner_price_violins,
        "price_outliers": charts.price_outliers,
        "pearson_matrix": charts.correlation_heatmap,
        "top_brand_counts": charts.top_brand_counts,
        "color_shares": charts.color_shares,
    }


def refresh_dashboard(
    warehouse: Warehouse,
    brands: Sequence[str] | None = charts.SELECTED_BRANDS,
    top_brands: int = charts.TOP_BRANDS,
) -> DataFrame:
    """Overwrite each feed, and return its row count along with the source car count.

    Published versions are immutable, so the feeds stay consistent even if retraining finishes
    during the refresh. Feeds are built concurrently, each reading only the columns it needs.
    """
    version = warehouse.versions(CLEANED).latest()
    cars = cleaning.coerce_for_charts(
        one_hot.decode(version.snapshot(), dict.fromkeys(CATEGORIES))
    )
    car_count = cars.count()
    builders = feeds(brands, top_brands)

    def publish(feed: str) -> tuple[str, int, int]:
        part = warehouse.versions("feeds", feed).replace(
            builders[feed](cars), source=version.name
        )
        return feed, part.read().count(), car_count

    feed_stats = map_concurrently(warehouse.spark, publish, builders)
    return create_local_dataframe(
        warehouse.spark, feed_stats, "feed string, feed_rows bigint, cars bigint"
    )
