"""WARC archives with indexed random access.

Writing produces an index with the file, offset, length, URL and digest of every record. Readers
filter that index with ordinary DataFrame operations and fetch only the matching byte ranges. The
ranges are sorted, and nearby ones are coalesced into a single read.

Each task attempt writes its own files, and Spark commits the index rows of only one attempt. A
lost executor can therefore leave orphaned files, but the index never references them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    conv,
    count,
    floor,
    lit,
    lpad,
    md5,
    regexp_replace,
    sha1,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from forecourt.llm import warc_records
from forecourt.llm.batches import null_to_empty, text_slices
from forecourt.session import join_lookup, spill
from forecourt.sources import files

TARGET_FILE_BYTES = 1 << 30
# Selected records that start within the same split of this size are read by one task.
SPLIT_BYTES = 8 << 20
# Reading over a gap of this size is cheaper than another request to an object store.
MAX_GAP_BYTES = 256 << 10
MAX_RANGE_BYTES = 4 << 20

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "digest": pa.string(),
        "payload": pa.binary(),
    }
)

Entry = dict[str, Any]


def payload_digest(payload: Column) -> Column:
    """Return the payload's SHA-1 digest in upper-case base32, converted 40 bits at a time."""
    return transform(array(sha1(payload)), _hex_to_base32)[0]


def _hex_to_base32(hexadecimal: Column) -> Column:
    chunks = [
        lpad(conv(hexadecimal.substr(i, 10), 16, 32), 8, "0") for i in (1, 11, 21, 31)
    ]
    return translate(
        concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def _record_id(archive_id: str) -> Column:
    md5_hex = md5(concat_ws(" ", lit(archive_id), "page_id", "digest", "url"))
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5_hex, pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _file_system(folder: str) -> tuple[arrow_fs.FileSystem, str]:
    if folder.startswith("file:"):
        return arrow_fs.LocalFileSystem(), folder.removeprefix("file:")
    return arrow_fs.FileSystem.from_uri(folder)


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return warc_records.pack_record(headers, b"software: forecourt\r\n")


def _build_page_record(page: Entry, date: str) -> bytes:
    is_revisit = page["record_type"] == "revisit"
    block = warc_records.build_http_headers(len(page["payload"])) + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": warc_records.header_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Refers-To": page["original"],
        "WARC-Profile": warc_records.REVISIT_PROFILE if is_revisit else None,
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return warc_records.pack_record(headers, block)


def _write_files(
    pages: Iterator[Entry], folder: str, date: str, size: int
) -> Iterator[Entry]:
    """Write pages to files of about ``size`` bytes, yielding an index entry for each page."""
    fs, path = _file_system(folder)
    for first_page in pages:
        fs.create_dir(path)
        filename = f"{uuid.uuid4().hex}.warc.gz"
        with fs.open_output_stream(
            f"{path}/{filename}", None, buffer_size=1 << 20
        ) as stream:
            offset = stream.write(_build_warcinfo_record(filename, date))
            for page in chain([first_page], pages):
                length = stream.write(_build_page_record(page, date))
                yield page | {
                    "payload": None,
                    "file": filename,
                    "offset": offset,
                    "length": length,
                }
                offset += length
                if offset >= size:
                    break


def _write_partition(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, size: int
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["payload"])
    )
    pages = chain.from_iterable(chunk.to_pylist() for chunk in chunks)
    for entries in batched(_write_files(pages, folder, date, size), 10_000):
        yield pa.RecordBatch.from_pylist(list(entries), INDEX_SCHEMA)


def coalesce_ranges(
    entries: Iterable[Entry],
    gap_bytes: int = MAX_GAP_BYTES,
    range_bytes: int = MAX_RANGE_BYTES,
) -> Iterator[list[Entry]]:
    """Group one file's offset-sorted entries so that each group needs a single range read."""
    group: list[Entry] = []
    for entry in entries:
        if group:
            gap = entry["offset"] - group[-1]["offset"] - group[-1]["length"]
            range_size = entry["offset"] + entry["length"] - group[0]["offset"]
            if gap > gap_bytes or range_size > range_bytes:
                yield group
                group = []
        group.append(entry)
    if group:
        yield group


def _parse_record(gzip_member: memoryview, entry: Entry) -> Entry:
    headers, block = warc_records.unpack_record(gzip_member)
    header_digest = headers["WARC-Payload-Digest"]
    payload = (
        warc_records.extract_http_body(block)
        if headers["WARC-Type"] == "response"
        else None
    )
    actual_digest = (
        header_digest if payload is None else warc_records.labelled_digest(payload)
    )
    if not actual_digest == header_digest == f"sha1:{entry['digest']}":
        raise ValueError("the payload does not have the digest that the index gives")
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": entry["url"],
        "record_type": headers["WARC-Type"],
        "digest": entry["digest"],
        "payload": payload,
    }


def _read_range(source: pa.NativeFile, entries: list[Entry]) -> Iterator[Entry]:
    start = entries[0]["offset"]
    data = memoryview(
        source.read_at(entries[-1]["offset"] + entries[-1]["length"] - start, start)
    )
    for entry in entries:
        relative_offset = entry["offset"] - start
        try:
            yield _parse_record(
                data[relative_offset : relative_offset + entry["length"]], entry
            )
        except (KeyError, ValueError) as error:
            raise ValueError(
                f"damaged record at {entry['offset']} in {entry['file']}"
            ) from error


def _read_partition(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, path = _file_system(folder)
    entries = chain.from_iterable(batch.to_pylist() for batch in batches)
    for filename, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{path}/{filename}") as source:
            for group in coalesce_ranges(file_entries):
                yield pa.RecordBatch.from_pylist(
                    list(_read_range(source, group)), RECORD_SCHEMA
                )


def _with_original_record_id(pages: DataFrame, revisit_from_bytes: int) -> DataFrame:
    """Add ``original``: the referenced record ID for revisits, and null for other pages.

    Duplicates are detected from digests alone. The result is joined back by page to avoid skew:
    a payload shared by a third of the table would otherwise end up in a single task.
    """
    digests = spill(
        pages.where(F.length("payload") >= revisit_from_bytes).drop("payload", "url")
    )
    first_page = F.min(when(col("page_id").isNotNull(), struct("page_id", "record_id")))
    groups = digests.groupBy("digest").agg(
        first_page.alias("first"), count("*").alias("copies")
    )
    revisits = spill(
        join_lookup(digests, groups.where("copies > 1"), ["digest"])
        .where(~col("page_id").eqNullSafe(col("first.page_id")))
        .select(
            struct("page_id", "digest").alias("page"),
            col("first.record_id").alias("original"),
        )
        .distinct()
    )
    keyed_pages = pages.withColumn("page", struct("page_id", "digest"))
    return keyed_pages.join(revisits, "page", "left").drop("page")


@dataclass(frozen=True)
class WarcArchive:
    """A directory with WARC files under ``records`` and a Parquet index under ``index``.

    Executors access the files through PyArrow, on a shared mount, HDFS or an object store.
    """

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        *,
        revisit_from_bytes: int = 0,
        captured_at: datetime | None = None,
        file_bytes: int = TARGET_FILE_BYTES,
    ) -> WarcArchive:
        """Write one record per row of ``pages`` to a new archive.

        The payload is the UTF-8 encoded HTML, or empty if that is null. Identical payloads of at
        least ``revisit_from_bytes`` are deduplicated: the smallest ``page_id`` (nulls last) becomes
        the response record and the rest become revisit records. A page never revisits its own ID,
        so duplicate rows produce identical records. Null URLs are preserved in the index.
        """
        archive = cls(pages.sparkSession, folder)
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        payload = null_to_empty("html").cast("binary")
        records = (
            pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
            .withColumn("digest", payload_digest(col("payload")))
            .withColumn("record_id", _record_id(uuid.uuid4().hex))
        )
        record_type = when(col("original").isNull(), "response").otherwise("revisit")
        typed_records = _with_original_record_id(
            records, revisit_from_bytes
        ).withColumn("record_type", record_type)
        writer = partial(
            _write_partition, folder=archive._records, date=date, size=file_bytes
        )
        typed_records.mapInArrow(writer, from_arrow_schema(INDEX_SCHEMA)).write.parquet(
            f"{folder}/index"
        )
        return archive

    @property
    def _records(self) -> str:
        return files.qualify_path(self.spark, f"{self.folder}/records")

    def index(self) -> DataFrame:
        """Read the index: one row per record, with the columns of ``INDEX_SCHEMA``."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read_records(self, index_rows: DataFrame) -> DataFrame:
        """Read each distinct record in ``index_rows`` as stored, so revisits have no payload.

        The job fails if a record is corrupt or does not match its index entry.
        """
        split_id = floor(col("offset") / SPLIT_BYTES)
        # An explicit count prevents partition coalescing: a few index rows can mean a large read.
        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        sorted_index = (
            index_rows.select(
                "url", "digest", "file", "offset", "length", split_id.alias("stretch")
            )
            .repartition(num_partitions, "file", "stretch")
            .distinct()
            .sortWithinPartitions("file", "offset")
        )
        reader = partial(_read_partition, folder=self._records)
        return sorted_index.mapInArrow(reader, from_arrow_schema(RECORD_SCHEMA))

    def read_pages(self, index_rows: DataFrame | None = None) -> DataFrame:
        """Read the records in ``index_rows`` (all by default), each with its full ``payload``.

        Revisits take their payload from the original response, whose page ID becomes ``refers_to``.
        Each response is read once for all its revisits, whether or not it is in ``index_rows``.
        """
        index_rows = self.index() if index_rows is None else index_rows
        is_revisit = col("record_type") == "revisit"
        revisit_digests = index_rows.where(is_revisit).select("digest").distinct()
        original_rows = (
            self.index().where(~is_revisit).join(revisit_digests, "digest", "left_semi")
        )
        originals = self.read_records(original_rows.dropDuplicates(["digest"])).select(
            "digest", "payload", col("page_id").alias("refers_to")
        )
        revisits = self.read_records(index_rows.where(is_revisit)).drop("payload")
        return self.read_records(index_rows.where(~is_revisit)).unionByName(
            join_lookup(revisits, originals, ["digest"]), allowMissingColumns=True
        )
