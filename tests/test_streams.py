"""Tests that streams avoid data loss and duplicates with late data and mid-batch failures."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from forecourt.operators.repeats import deduplicate_within_batches
from forecourt.plans import streams
from forecourt.session import get_shared_folder
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import Part
from forecourt.streaming import listings
from forecourt.streaming.runner import read_input_stream, read_csv_stream
from tests.support import make_listing, collect_rows, table_rows, write_table


def day(offset):
    return datetime(2025, 1, 1) + timedelta(days=offset)


@pytest.fixture
def deliver(spark, tmp_path, warehouse):
    """Return a helper that writes rows to a new input file and runs a stream until caught up."""
    inputs = Inputs(spark, str(tmp_path / "data"))
    file_ids = iter(range(100))

    def write_and_run(start_query, *rows):
        if rows:
            path = f"{inputs.path('used_car')}/{next(file_ids)}.parquet"
            write_table(path, "used_car", list(rows))
        query = start_query(read_input_stream(inputs, "used_car"), warehouse)
        query.awaitTermination()
        return query

    return write_and_run


def test_dedup_emits_one_source_row_per_listing(spark, data_dir):
    source_rows = table_rows(data_dir, "used_car")
    output_rows = collect_rows(streams.stream_listing_dedup(spark, data_dir))
    ids = {row["used_car_id"] for row in source_rows}
    assert sorted(row["used_car_id"] for row in output_rows) == sorted(ids)
    assert {tuple(row.values()) for row in output_rows} <= {
        tuple(row.values()) for row in source_rows
    }


def test_dedup_evicts_old_state_without_data_loss_or_duplicates(warehouse, deliver):
    def ingest_scrapes(day_by_id):
        rows = (
            make_listing(key, scraped_datetime=n and day(n))
            for key, n in day_by_id.items()
        )
        return deliver(listings.keep_first_sightings, *rows)

    ingest_scrapes({1: 1, 2: 1, 3: None})
    ingest_scrapes({4: 100})
    ingest_scrapes({4: 101, 5: 3})
    last_query = ingest_scrapes({1: 102, 3: 102, 6: 2, 7: 86, 8: 87})
    deduplicated_df = warehouse.table(listings.DEDUPLICATED_LISTINGS).read()
    expected_days = {1: 1, 2: 1, 3: None, 4: 100, 5: 3, 6: 2, 7: 86, 8: 87}
    actual = sorted(deduplicated_df.select("used_car_id", "scraped_datetime").collect())
    assert actual == [(key, n and day(n)) for key, n in expected_days.items()]
    assert last_query.lastProgress.stateOperators[0].numRowsTotal <= 4


@pytest.mark.parametrize("published", [False, True])
def test_writes_exactly_once_despite_failure_before_or_after_publish(
    warehouse, deliver, monkeypatch, published
):
    track_states = listings.track_listing_states
    original_publish = Part.publish

    def failing_publish(part, **metadata):
        if published:
            original_publish(part, **metadata)
        raise OSError("stopped")

    deliver(track_states, make_listing(1, scraped_datetime=day(5), price=5))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Part, "publish", failing_publish)
        deliver(
            track_states,
            make_listing(1, scraped_datetime=day(9), price=9),
            make_listing(2, price=2),
        )
    deliver(track_states)
    deliver(track_states, make_listing(1, scraped_datetime=day(1), price=1))
    states_df = listings.listing_state_table(warehouse).read()
    actual = states_df.select("used_car_id", "scrapes", "price").collect()
    assert sorted(actual) == [(1, 3, 9), (2, 1, 2)]


def inject_publish_failure(patch, folder_name):
    original_publish = Part.publish

    def publish_or_fail(part, **metadata):
        if part.root.endswith(folder_name):
            raise OSError("stopped")
        return original_publish(part, **metadata)

    patch.setattr(Part, "publish", publish_or_fail)


def test_price_trend_counts_duplicate_car_once_across_restarts(warehouse, deliver):
    deliver(
        listings.track_price_trend,
        make_listing(1, price=10),
        make_listing(2, active=False),
    )
    deliver(
        listings.track_price_trend, make_listing(1, price=10), make_listing(1, price=30)
    )
    trend_df = listings.price_trend_table(warehouse).read()
    assert trend_df.select("cars", "mean_price").collect() == [(2, 20)]


def test_duplicate_only_batch_advances_watermark(warehouse, deliver):
    for key, day_offset in [(1, 1), (1, 14), (1, 14), (2, -1), (3, 0)]:
        deliver(
            listings.keep_first_sightings,
            make_listing(key, scraped_datetime=day(day_offset)),
        )
    deduplicated_df = warehouse.table(listings.DEDUPLICATED_LISTINGS).read()
    assert sorted(row.used_car_id for row in deduplicated_df.collect()) == [1, 2, 3]


def test_hot_key_is_deduplicated_before_stateful_operator(deliver):
    hot_key_rows = [make_listing(1, price=price) for price in range(500)]
    query = deliver(listings.keep_first_sightings, *hot_key_rows, make_listing(2))
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        == 0
    )


def test_deduplicate_within_batches_preserves_all_keys(spark):
    df = spark.range(0, 30_000, 1, 2).selectExpr(
        "nullif(id % 5, 4) AS a", "string(id % 2) AS b"
    )
    actual = deduplicate_within_batches(df, ["a", "b"]).collect()
    assert set(actual) == set(df.distinct().collect()) and len(actual) <= 40


def test_micro_batches_leave_no_files_in_shared_folder(spark, deliver):
    folder = Path(get_shared_folder(spark))
    paths_before = set(folder.iterdir())
    for key in (1, 2):
        deliver(listings.keep_first_sightings, make_listing(key))
    assert set(folder.iterdir()) == paths_before
