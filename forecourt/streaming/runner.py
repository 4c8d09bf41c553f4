"""Helpers to start streaming queries with exactly-once writes and to read tables as streams."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forecourt.schemas import INPUT_TABLES
from forecourt.session import new_scratch_path, scratch_space, set_defaults
from forecourt.sources import landing
from forecourt.sources.inputs import Inputs
from forecourt.sources.warehouse import Warehouse

BYTES_PER_BATCH = 32 * 2**30

# Streams that must detect arbitrarily late duplicates keep one key per row. RocksDB holds
# this state on disk; Spark's default state store holds it on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def _stream_settings(spark: SparkSession) -> dict[str, str]:
    """Return the Spark settings for a streaming query.

    Each shuffle partition has its own state store, so local mode uses one per core instead of 200.
    """
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return STATE_SETTINGS
    return STATE_SETTINGS | {"spark.sql.shuffle.partitions": str(sc.defaultParallelism)}


def read_input_stream(inputs: Inputs, table_name: str) -> DataFrame:
    """Stream an input table as its files land. The table must be a directory."""
    reader = inputs.spark.readStream.schema(INPUT_TABLES[table_name])
    return reader.option("maxBytesPerTrigger", BYTES_PER_BATCH).parquet(
        inputs.path(table_name)
    )


def read_csv_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the plain ``*.csv`` files under ``folder`` with the ``landed_batches`` schema.

    Files must appear atomically, so write them under a temporary name first. ``maxFileAge`` is
    raised because Spark by default skips files over a week older than the newest one.
    """
    reader = spark.readStream.options(
        maxBytesPerTrigger=BYTES_PER_BATCH, maxFileAge="36500d"
    )
    return landing.csv_files(reader, folder)


def replay(inputs: Inputs, table_name: str, num_batches: int = 3) -> DataFrame:
    """Replay an input table's current rows, unchanged, in about ``num_batches`` micro-batches.

    A file cannot be split across batches. A table with too few files is therefore first rewritten,
    in row order, into enough files for every batch to use all cores.
    """
    spark = inputs.spark
    source_df = inputs.read(table_name)
    path = inputs.path(table_name)
    if len(source_df.inputFiles()) < num_batches:
        path = new_scratch_path(spark, "replay")
        rows_per_file = (
            source_df.count() // (num_batches * spark.sparkContext.defaultParallelism)
            + 1
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
        source_df = spark.read.schema(source_df.schema).parquet(path)
    files_per_batch = math.ceil(len(source_df.inputFiles()) / num_batches)
    reader = spark.readStream.schema(source_df.schema)
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    warehouse: Warehouse,
    table_name: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that writes to a warehouse table, or resume it from its checkpoint.

    ``write_batch`` receives each micro-batch and a label that is stable across retries. For
    exactly-once writes, it must evaluate the batch once and finish by publishing a part of
    ``table_name`` with that label. If ``every`` sets a trigger interval, such as ``"1 minute"``,
    the query keeps running; otherwise it stops after processing all available data.
    """
    spark = warehouse.spark
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        label = f"batch-{batch_id}"
        if warehouse.table(table_name).batches.find(label):
            # Already committed, but the batch must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_space(spark):
            write_batch(batch_df, label)

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", warehouse.path("checkpoints", table_name))
        .trigger(**trigger)
    )
    # A query copies the session settings when it starts, so they can be restored right afterwards.
    applied_settings = set_defaults(spark, _stream_settings(spark))
    try:
        return writer.start()
    finally:
        for setting in applied_settings:
            spark.conf.unset(setting)
