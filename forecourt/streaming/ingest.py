"""Streaming ingestion of landed files, fetched pages and bidding results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from forecourt.operators import coe_records, landed_files, listing_pages
from forecourt.operators.repeats import deduplicate_by_key
from forecourt.session import spill
from forecourt.sources.tables import UpsertTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import start

LANDED_ROWS = "landed_rows"
PAGE_ROWS = "page_rows"
CURRENT_COE_RECORDS = "current_coe_records"


def ingest_landed_files(
    files: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each CSV file's typed records to ``LANDED_ROWS``; the state holds only file names."""

    def write_batch(batch_df: DataFrame, label: str) -> None:
        records = spill(batch_df)
        warehouse.quarantine(LANDED_ROWS).append(landed_files.rejected(records), label)
        warehouse.table(LANDED_ROWS).append(landed_files.loadable(records), label)

    typed_records = landed_files.typed_records(deduplicate_by_key(files, ["file_name"]))
    return start(typed_records, write_batch, warehouse, LANDED_ROWS, every)


def ingest_listing_pages(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each fetched page's row to ``PAGE_ROWS``; only extracted rows are shuffled."""
    rejection_reason = when(col("used_car_id").isNull(), "no_id").when(
        col("posted_datetime").isNull(), "no_posted_date"
    )

    def write_batch(batch_df: DataFrame, label: str) -> None:
        records = spill(batch_df)
        rejected = records.select(
            "page_id", "listing_url", rejection_reason.alias("reason")
        )
        warehouse.quarantine(PAGE_ROWS).append(
            rejected.where(col("reason").isNotNull()), label
        )
        warehouse.table(PAGE_ROWS).append(
            records.where(rejection_reason.isNull()), label
        )

    extracted = deduplicate_by_key(listing_pages.weekly_rows(pages), ["page_id"])
    return start(extracted, write_batch, warehouse, PAGE_ROWS, every)


def coe_record_table(warehouse: Warehouse) -> UpsertTable:
    """Return the table holding the latest version of each bidding result and its source page."""
    root = warehouse.path("tables", CURRENT_COE_RECORDS)
    return UpsertTable(warehouse.spark, root, coe_records.current_records)


def ingest_coe_responses(
    pages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert parsed bidding results into ``coe_record_table``.

    The table keeps the highest version of each record regardless of arrival order, so late and
    duplicate pages need no streaming state.
    """

    def write_batch(batch_df: DataFrame, label: str) -> None:
        parsed = spill(batch_df)
        rejected = coe_records.get_rejected_records(parsed)
        warehouse.quarantine(CURRENT_COE_RECORDS).append(rejected, label)
        coe_record_table(warehouse).upsert(coe_records.current_records(parsed), label)

    return start(
        coe_records.parse_responses(pages),
        write_batch,
        warehouse,
        CURRENT_COE_RECORDS,
        every,
    )
