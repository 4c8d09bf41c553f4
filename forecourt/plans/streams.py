"""Queries that replay an input table as a stream of micro-batches and return the sink table."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.jobs.scoring import load_scorer
from forecourt.operators.coe_records import RECORD_FIELDS
from forecourt.plans.common import get_model_warehouse, read_encoder
from forecourt.sources.inputs import Inputs
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming import ingest, listings, scoring
from forecourt.streaming.runner import replay


def _run_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    stream: Callable[[DataFrame, Warehouse], StreamingQuery],
) -> Warehouse:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.working_copy(inputs)
    stream(replay(inputs, table), warehouse).awaitTermination()
    return warehouse


def stream_landed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each landed CSV file exactly once and return the typed records."""
    warehouse = _run_stream(
        spark, data_dir, "landed_batches", ingest.ingest_landed_files
    )
    return warehouse.table(ingest.LANDED_ROWS).read()


def stream_page_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one typed row per fetch of a listing page that has an ID and a posted date."""
    warehouse = _run_stream(
        spark, data_dir, "listing_pages", ingest.ingest_listing_pages
    )
    return warehouse.table(ingest.PAGE_ROWS).read()


def stream_coe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return COE bidding results with all revisions applied, regardless of page arrival order."""
    warehouse = _run_stream(
        spark, data_dir, "coe_api_pages", ingest.ingest_coe_responses
    )
    return (
        ingest.coe_record_table(warehouse).read().select(*RECORD_FIELDS, "fetched_at")
    )


def stream_listing_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream to one row per listing, retaining state for 14 days."""
    warehouse = _run_stream(spark, data_dir, "used_car", listings.keep_first_sightings)
    return warehouse.table(listings.DEDUPLICATED_LISTINGS).read()


def stream_listing_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each listing's scrape count, current price and sale status, including late data."""
    warehouse = _run_stream(spark, data_dir, "used_car", listings.track_listing_states)
    return listings.listing_state_table(warehouse).read()


def stream_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean price and depreciation by brand and age, updating on each micro-batch."""
    warehouse = _run_stream(spark, data_dir, "used_car", listings.track_price_trend)
    return listings.price_trend_table(warehouse).read()


def stream_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct request on arrival, loading the model only once."""
    stream = partial(
        scoring.score_requests,
        scorer=load_scorer(
            get_model_warehouse(spark, data_dir), read_encoder(spark, data_dir)
        ),
        options=Inputs(spark, data_dir).read("form_options"),
    )
    return (
        _run_stream(spark, data_dir, "price_requests", stream)
        .table(scoring.LIVE_SCORES)
        .read()
    )
