"""Parquet tables with atomic commits that stay readable if a job fails at any point.

A table is a directory of parts. Each write goes into a new part and commits by creating the next
numbered marker file in ``_published``; readers see only parts with a marker. No data is renamed,
overwritten or deleted, so this also holds on object stores. A table supports one writer at a time.

A stream adds a part every minute for months, so reads and writes avoid listing the parts: the
latest marker is found by binary search, a label through its own directory in ``_labels``, and the
data files through the short list of segments stored in the latest marker.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error
from pyspark.sql.types import StructType

from forecourt.session import create_local_dataframe
from forecourt.sources import files

MARKERS_DIR = "_published"
LABELS_DIR = "_labels"

# Number of same-tier segments that are compacted into one segment of the next tier.
COMPACTION_FACTOR = 16


class NotPublished(LookupError):
    """Raised when a required table, model or report has not been published yet."""


def enforce_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and validate their types and nullability.

    A type mismatch fails immediately; a null in a required column fails at write time.
    """
    rows = rows.select(*schema.names)
    if rows.schema.simpleString() != schema.simpleString():
        raise TypeError(
            f"expected {schema.simpleString()}, got {rows.schema.simpleString()}"
        )
    required = [field.name for field in schema if not field.nullable]
    return rows.withColumns(
        {name: coalesce(name, raise_error(f"{name} is required")) for name in required}
    )


class Segment(NamedTuple):
    """A set of Parquet files in a table.

    External segments have a fully qualified path and no tier, and are never compacted.
    """

    path: str
    tier: int | None


def _marker_path(root: str, version: int) -> str:
    return f"{root}/{MARKERS_DIR}/{version:010d}.json"


def _segment_paths(root: str, segments: list[Segment]) -> list[str]:
    return [path if tier is None else f"{root}/{path}" for path, tier in segments]


@dataclass(frozen=True)
class Part:
    """The output of a single write, in a directory named ``<number>.<label>.<attempt>``."""

    spark: SparkSession
    root: str
    name: str

    @property
    def number(self) -> int:
        """The part's sequential version number."""
        return int(self.name.split(".")[0])

    @property
    def label(self) -> str:
        """The label of the run or batch that wrote the part."""
        return self.name.split(".")[1]

    @cached_property
    def facts(self) -> dict[str, Any]:
        """The commit metadata recorded when the part was published."""
        return files.read_json(self.spark, _marker_path(self.root, self.number))[
            "facts"
        ]

    def path(self, item: str = "rows") -> str:
        """Return the path of an item in this part."""
        return f"{self.root}/{self.name}/{item}"

    def publish(self, **facts: Any) -> Part:
        """Commit the part atomically, making its contents visible to readers."""
        files.write_json(
            self.spark, f"{self.root}/{LABELS_DIR}/{self.label}/{self.name}.json", {}
        )
        marker = {"name": self.name, "facts": facts}
        files.write_json(self.spark, _marker_path(self.root, self.number), marker)
        return self

    def publish_rows(self, rows: DataFrame, /, **facts: Any) -> Part:
        """Write the part's rows and publish it."""
        rows.write.parquet(self.path())
        return self.publish(schema=rows.schema.jsonValue(), **facts)

    def schema(self) -> StructType:
        """Return the schema of the part's rows."""
        return StructType.fromJson(self.facts["schema"])

    def read(self) -> DataFrame:
        """Read only the rows written in this part."""
        return self.spark.read.schema(self.schema()).parquet(self.path())

    def segments(self) -> list[Segment]:
        """Return the segments that make up the table as of this part."""
        return [
            Segment(*entry)
            for entry in self.facts.get("segments", [(f"{self.name}/rows", 0)])
        ]

    def snapshot(self, schema: StructType | None = None) -> DataFrame:
        """Read the full table as of this part."""
        reader = self.spark.read.schema(schema or self.schema())
        return reader.parquet(*_segment_paths(self.root, self.segments()))


class VersionedDataset:
    """A dataset that jobs replace or append to; its latest part is the current version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _is_free(self, version: int) -> bool:
        return not files.exists(self.spark, _marker_path(self.root, version))

    def _numbered(self, version: int) -> Part:
        return self.named(
            files.read_json(self.spark, _marker_path(self.root, version))["name"]
        )

    def count(self) -> int:
        """Return the number of published parts."""
        upper_bound = 1
        while not self._is_free(upper_bound):
            upper_bound *= 16
        return bisect_left(range(1, upper_bound), True, key=self._is_free)

    def parts(self) -> list[Part]:
        """Return all published parts, oldest first."""
        return [self._numbered(index + 1) for index in range(self.count())]

    def exists(self) -> bool:
        """Return whether any part has been published."""
        return not self._is_free(1)

    def find(self, label: str) -> Part | None:
        """Return the published part with this label, or None."""
        for name in files.list_folder(self.spark, f"{self.root}/{LABELS_DIR}/{label}"):
            attempt = self.named(name.removesuffix(".json"))
            if (
                not self._is_free(attempt.number)
                and self._numbered(attempt.number) == attempt
            ):
                return attempt
        return None

    def named(self, name: str) -> Part:
        """Return a part by name, such as one referenced in another part's metadata."""
        return Part(self.spark, self.root, name)

    def latest(self) -> Part:
        """Return the most recently published part."""
        if not self.exists():
            raise NotPublished(f"nothing has been published in {self.root}")
        return self._numbered(self.count())

    def begin(self, label: str = "version") -> Part:
        """Start a new part, which is invisible to readers until it is published."""
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        return self.named(f"{self.count() + 1:010d}.{label}.{uuid.uuid4().hex[:12]}")

    def replace(self, rows: DataFrame, /, **facts: Any) -> Part:
        """Publish these rows as the new version."""
        return self.begin().publish_rows(rows, **facts)

    def read(self) -> DataFrame:
        """Read the latest version."""
        return self.latest().snapshot()


class AppendTable:
    """An append-only table with idempotent writes: each labelled batch is appended at most once.

    Batches undergo tiered compaction, so both the segment count and the write amplification grow
    only logarithmically with the number of batches.
    ``arrange`` is applied to the rows of each compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | None = None,
        arrange: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        merge_every: int = COMPACTION_FACTOR,
    ):
        self.spark = spark
        self.batches = VersionedDataset(spark, root)
        self.schema = schema
        self.arrange = arrange
        self.merge_every = merge_every

    def create(self) -> bool:
        """Create an empty table if none exists, and return whether it was created."""
        if self.batches.exists():
            return False
        self.append(create_local_dataframe(self.spark, [], self.schema), "created")
        return True

    def adopt(self, path: str) -> None:
        """Create the table from external Parquet files, read in place and never modified."""
        if self.batches.exists():
            raise FileExistsError(f"{self.batches.root} already holds a table")
        external_segment = Segment(files.qualify_path(self.spark, path), None)
        self.batches.begin("adopted").publish(segments=[external_segment])

    def append(
        self,
        rows: DataFrame,
        label: str,
        attachments: Mapping[str, DataFrame] | None = None,
        **facts: Any,
    ) -> Part:
        """Append a batch unless its label is already published; return the new or existing part.

        ``attachments``, such as the inputs the batch consumed, are published in the same commit.
        """
        if existing_part := self.batches.find(label):
            return existing_part
        if self.schema is not None:
            rows = enforce_schema(rows, self.schema)
        previous = self.batches.latest().segments() if self.batches.exists() else []
        part = self.batches.begin(label)
        for item, df in {**(attachments or {}), "rows": rows}.items():
            df.write.parquet(part.path(item))
        segments = self._merged(
            [*previous, Segment(f"{part.name}/rows", 0)], part, rows.schema
        )
        return part.publish(schema=rows.schema.jsonValue(), segments=segments, **facts)

    def _merged(
        self, segments: list[Segment], part: Part, schema: StructType
    ) -> list[Segment]:
        retained = segments[: -self.merge_every]
        candidates = segments[-self.merge_every :]
        tier = candidates[-1].tier
        if [segment.tier for segment in candidates] != [tier] * self.merge_every:
            return segments
        item = f"tier-{tier + 1}"
        rows = self.spark.read.schema(schema).parquet(
            *_segment_paths(part.root, candidates)
        )
        self.arrange(rows).write.parquet(part.path(item))
        return self._merged(
            [*retained, Segment(f"{part.name}/{item}", tier + 1)], part, schema
        )

    def locations(self) -> list[str]:
        """Return the Parquet paths that make up the table."""
        return _segment_paths(self.batches.root, self.batches.latest().segments())

    def fingerprint(self) -> str:
        """Return a fingerprint of the table's current contents."""
        return files.fingerprint(self.spark, *self.locations())

    def read(self) -> DataFrame:
        """Read the current snapshot; later appends do not change the returned DataFrame."""
        return self.batches.latest().snapshot(self.schema)


class UpsertTable:
    """A merge-on-read table with one row per key, designed for frequent, small upserts.

    An upsert appends only the changed rows, so its cost scales with the batch, not the table.
    ``resolve`` deduplicates rows with the same key on read and during compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        resolve: Callable[[DataFrame], DataFrame],
        merge_every: int = COMPACTION_FACTOR,
    ):
        self.changes = AppendTable(
            spark, root, arrange=resolve, merge_every=merge_every
        )
        self.resolve = resolve

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Apply a batch of changed rows, unless one with this label has been applied."""
        self.changes.append(changes, label)

    def read(self) -> DataFrame:
        """Read the current row for each key."""
        return self.resolve(self.changes.read())
