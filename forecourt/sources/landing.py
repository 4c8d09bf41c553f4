"""Ingest raw files from crawlers and form submissions into the input tables.

Listing and opening millions of small files is slow, so they are read only once, at ingestion.
Ingesting a file twice creates duplicate rows, which every downstream job deduplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import col, regexp_extract, xxhash64, zeroifnull
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from forecourt.functions.parsing import parse_digits
from forecourt.schemas import INPUT_TABLES, TIMESTAMP
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import enforce_schema

Reader = DataFrameReader | DataStreamReader


def _glob_options(pattern: str) -> dict[str, str]:
    return {"pathGlobFilter": pattern, "recursiveFileLookup": "true"}


def _read_whole_files(reader: Reader, folder: str, pattern: str) -> DataFrame:
    return reader.text(folder, wholetext=True, **_glob_options(pattern)).select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_modification_time").cast(TIMESTAMP).alias("written_at"),
        col("value").alias("text"),
    )


def _fetch_id(*columns: str) -> Column:
    return xxhash64(*columns).alias("page_id")


def csv_files(reader: Reader, folder: str) -> DataFrame:
    """Read the ``*.csv`` listing files under a folder, one row per file, identified by full path."""
    return _read_whole_files(reader, folder, "*.csv").toDF(
        "file_name", "landed_at", "csv_text"
    )


def service_responses(reader: Reader, folder: str) -> DataFrame:
    """Read COE bidding API responses saved as ``*<offset>.json``, one row per response."""
    offset = parse_digits(regexp_extract("path", r"([0-9]+)\.json\z", 1))
    return _read_whole_files(reader, folder, "*.json").select(
        _fetch_id("path", "written_at"),
        zeroifnull(offset).alias("page_offset"),
        col("written_at").alias("fetched_at"),
        col("text").alias("body"),
    )


def _read_json_lines(reader: Reader, folder: str, schema: StructType) -> DataFrame:
    return reader.json(folder, schema, mode="FAILFAST", **_glob_options("*.jsonl"))


def crawl_logs(reader: Reader, folder: str) -> DataFrame:
    """Read crawled pages from ``*.jsonl`` files with ``url``, ``fetched_at`` and ``html`` fields."""
    pages_df = _read_json_lines(reader, folder, INPUT_TABLES["listing_pages"][1:])
    return pages_df.select(_fetch_id(*pages_df.columns), *pages_df.columns)


def submitted_forms(reader: Reader, folder: str) -> DataFrame:
    """Read price requests from ``*.jsonl`` files whose keys match the table's column names."""
    return _read_json_lines(reader, folder, INPUT_TABLES["price_requests"])


READERS = {
    "landed_batches": csv_files,
    "coe_api_pages": service_responses,
    "index_pages": crawl_logs,
    "listing_pages": crawl_logs,
    "price_requests": submitted_forms,
}


def gather(inputs: Inputs, table: str, folder: str) -> None:
    """Read the files under a folder and append them to one of the input tables in ``READERS``."""
    df = enforce_schema(READERS[table](inputs.spark.read, folder), INPUT_TABLES[table])
    df.write.mode("append").parquet(inputs.path(table))
