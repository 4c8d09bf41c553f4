"""Incremental refresh of the warehouse and the cleaned table as CSV files land."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from forecourt.jobs import training
from forecourt.operators import landed_files
from forecourt.operators.cleaning import AS_OF_YEAR
from forecourt.operators.embeddings import Encoder
from forecourt.operators.incremental import filter_by_key_ranges
from forecourt.session import join_lookup, spill
from forecourt.sources.tables import AppendTable
from forecourt.sources.warehouse import Warehouse
from forecourt.streaming.runner import start

REFRESHED_FILES = "refreshed_files"

_CAR_KEY = ["id", "digest"]


def start_warehouse_refresh(
    files: DataFrame,
    warehouse: Warehouse,
    encoder: Encoder,
    as_of_year: int = AS_OF_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Append each file's records to ``used_car``, and any new cars to the cleaned table.

    ``files`` must contain each file only once, as ``read_csv_stream`` guarantees. A batch uses a
    stable label for each table, so a retry skips the tables it has already written. Its last step
    writes per-file record counts to ``REFRESHED_FILES``. The cleaned table is rebuilt only if it is
    missing, was built with different settings, or is stale after another job's load.
    """
    listings = warehouse.table("used_car")
    listings.create()
    cleaned = AppendTable(warehouse.spark, warehouse.path(training.CLEANED))
    last_label = listings.batches.latest().label
    interrupted = last_label.startswith(REFRESHED_FILES) and not cleaned.batches.find(
        last_label
    )
    if not interrupted:
        training.refresh_cleaned(warehouse, encoder, as_of_year)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        label = f"{REFRESHED_FILES}-{batch_label}"
        records = spill(batch_df)
        warehouse.quarantine("landed_records").append(
            landed_files.rejected(records), label
        )
        appended = listings.append(landed_files.loadable(records), label).read()
        cars = spill(training.cleaned_rows(appended, encoder, as_of_year))
        keys_in_range = filter_by_key_ranges(cleaned.read(), cars, "id").select(
            *_CAR_KEY
        )
        existing_keys = join_lookup(
            keys_in_range, cars.select(*_CAR_KEY), _CAR_KEY, "left_semi"
        )
        cleaned.append(
            cars.join(existing_keys, _CAR_KEY, "left_anti").select(*cars.columns),
            label,
            source=training.cleaning_fingerprint(warehouse, encoder, as_of_year),
            encoder=encoder.version,
            as_of_year=as_of_year,
            brands=None,
        )
        warehouse.table(REFRESHED_FILES).append(
            records.groupBy("file_name").count(), batch_label
        )

    return start(
        landed_files.typed_records(files),
        write_batch,
        warehouse,
        REFRESHED_FILES,
        every,
    )
