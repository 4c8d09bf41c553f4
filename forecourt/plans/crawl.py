"""Queries on search result pages that track crawl progress and pending work."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import index_pages
from forecourt.operators.incremental import get_posting_cutoff
from forecourt.sources.inputs import Inputs

CATCH_UP_AFTER = date(2025, 3, 1)


def index_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated absolute listing URLs and their posted dates from each result page."""
    return index_pages.page_links(Inputs(spark, data_dir).documents("index_pages"))


def index_page_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result page's reported result count, last page number and posted date range."""
    return index_pages.page_summaries(Inputs(spark, data_dir).documents("index_pages"))


def new_links_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links to crawl per result page: those posted after the latest stored listing."""
    inputs = Inputs(spark, data_dir)
    cutoff = get_posting_cutoff(inputs.read("used_car"))
    return index_pages.work_lists(inputs.documents("index_pages"), cutoff)


def links_since_date(
    spark: SparkSession, data_dir: str, after: date = CATCH_UP_AFTER
) -> DataFrame:
    """Return all links posted after the given date, with their fetch status."""
    inputs = Inputs(spark, data_dir)
    return index_pages.links_posted_after(
        inputs.documents("index_pages"), inputs.read("listing_pages"), after
    )


def cutoff_day_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listings not yet loaded, including cutoff-date listings the weekly load misses."""
    inputs = Inputs(spark, data_dir)
    existing_df = inputs.read("used_car")
    return index_pages.unloaded_listings(
        inputs.documents("index_pages"), existing_df, get_posting_cutoff(existing_df)
    )


def crawl_plan_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare planned and fetched result pages for the weekly crawl."""
    return index_pages.crawl_coverage(Inputs(spark, data_dir).read("index_pages"))
