"""Tests that tables stay readable after failures and that CSV files round-trip."""

import random
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, raise_error, when

from forecourt.operators.incremental import get_latest_per_key
from forecourt.schemas import USED_CAR
from forecourt.session import (
    CHECKPOINT_SETTING,
    create_local_dataframe,
    new_scratch_path,
    scratch_space,
    set_defaults,
    get_shared_folder,
    spill,
    run_concurrently,
)
from forecourt.sources import files
from forecourt.sources.tables import MARKERS_DIR, AppendTable, NotPublished, UpsertTable
from forecourt.sources.warehouse import Warehouse
from tests.support import make_listing


def make_failing_dataframe(spark):
    """Return a DataFrame that fails in one task, possibly after others have written output."""
    df = spark.range(0, 8, 1, 4)
    return df.select(when(df.id < 7, df.id).otherwise(raise_error("stop")).alias("id"))


def test_failed_replace_preserves_previous_version(spark, warehouse):
    table = warehouse.versions("numbers")
    with pytest.raises(NotPublished):
        table.read()
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stop"):
        table.replace(make_failing_dataframe(spark))
    assert table.read().count() == 3
    table.replace(table.read().where("id > 0"))
    assert table.read().count() == 2


def test_append_is_idempotent_across_retries(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "with space")).table("numbers")
    table.append(spark.range(2), "first")
    snapshot_df = table.read()
    with pytest.raises(Exception, match="stop"):
        table.append(make_failing_dataframe(spark), "second")
    assert table.read().count() == 2
    table.append(spark.range(8), "second")
    table.append(spark.range(8), "second")
    assert (snapshot_df.count(), table.read().count()) == (2, 10)


def test_declared_schema_rejects_type_mismatches_and_null_ids(spark, warehouse):
    df = create_local_dataframe(spark, [make_listing(1).values()], USED_CAR)
    table = warehouse.table("used_car")
    with pytest.raises(TypeError):
        table.append(df.withColumn("price", lit("dear")), "text")
    with pytest.raises(Exception, match="used_car_id is required"):
        table.append(df.withColumn("used_car_id", lit(None).cast("long")), "nameless")
    assert not table.batches.exists()


def test_upsert_results_match_before_and_after_compaction(spark, warehouse):
    def get_latest_records(df):
        return get_latest_per_key(df, ["key"], ["version"])

    table, expected = (
        UpsertTable(spark, warehouse.path("state"), get_latest_records, merge_every=2),
        {},
    )
    for batch_id, changes in enumerate(
        [{1: 5, 2: 1}, {1: 3}, {2: 4, 3: 1}, {3: 2}, {}]
    ):
        table.upsert(
            create_local_dataframe(spark, changes.items(), "key int, version int"),
            f"b{batch_id}",
        )
        expected |= {
            key: max(version, expected.get(key, 0)) for key, version in changes.items()
        }
        assert dict(table.read().collect()) == expected
    assert [segment.tier for segment in table.changes.batches.latest().segments()] == [
        2,
        0,
    ]


def test_compaction_preserves_all_rows_and_skips_external_files(spark, tmp_path):
    spark.range(100, 103).write.parquet(str(tmp_path / "given"))
    table = AppendTable(spark, str(tmp_path / "table"), merge_every=3)
    table.adopt(str(tmp_path / "given"))
    parts = [table.append(spark.range(n, n + 1, 1, 1), f"batch-{n}") for n in range(10)]
    assert [segment.tier for segment in parts[-1].segments()] == [None, 2, 0]
    assert sorted(row.id for row in table.read().collect()) == [
        *range(10),
        100,
        101,
        102,
    ]
    assert (parts[4].read().count(), parts[4].snapshot().count()) == (1, 8)


def test_file_requests_per_batch_stay_bounded_over_hundreds_of_batches(
    warehouse, monkeypatch
):
    versions = warehouse.versions("log")
    requests = []
    original_locate = files._locate
    monkeypatch.setattr(
        files,
        "_locate",
        lambda *args: requests.append(args[1]) or original_locate(*args),
    )
    for batch_id in range(300):
        requests.clear()
        assert not versions.find(f"batch-{batch_id}")
        versions.begin(f"batch-{batch_id}").publish(number=batch_id)
        assert len(requests) < 25 and not any(
            path.endswith(MARKERS_DIR) for path in requests
        )
    assert versions.latest().facts == {"number": 299}
    assert versions.find("batch-7").facts == {"number": 7}


def test_label_is_visible_only_after_its_commit_marker_is_written(warehouse):
    versions = warehouse.versions("log")
    conflicting_part = versions.begin("slower")
    published_part = versions.begin("faster").publish()
    with pytest.raises(FileExistsError):
        conflicting_part.publish()
    assert versions.find("slower") is None and versions.parts() == [published_part]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "x").startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_scratch_space_cleans_up_only_its_own_tables(spark):
    existing_df = spill(spark.range(3))
    folder = Path(get_shared_folder(spark))
    paths_before = set(folder.iterdir())
    with pytest.raises(ZeroDivisionError), scratch_space(spark):
        assert run_concurrently(spark, lambda: spill(spark.range(2)).count()) == [2]
        run_concurrently(spark, lambda: 1 / 0)
    assert set(folder.iterdir()) == paths_before and existing_df.count() == 3


def test_defaults_do_not_override_existing_session_config(spark):
    session = spark.newSession()
    session.conf.set("chosen", "mine")
    assert set_defaults(session, {"chosen": "default", "open": "default"}) == ["open"]
    assert (session.conf.get("chosen"), session.conf.get("open")) == ("mine", "default")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_shared_folder_raises(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
