"""Parse Certificate of Entitlement (COE) bidding results from the API's paginated JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode_outer, when

from forecourt.functions.json_values import (
    as_integer,
    as_string,
    objects_at,
    parse_object,
)
from forecourt.functions.parsing import parse_iso_month
from forecourt.operators.incremental import get_latest_per_key
from forecourt.schemas import COE_PRICE

RECORD_FIELDS = tuple(name for name in COE_PRICE.names if name != "timestamp")

# Maps each field to its JSON key in the API response.
RECORD_KEYS = {name: name for name in RECORD_FIELDS} | {"coe_id": "_id"}

# Pages overlap and may revise earlier records. The latest version sorts last by these columns.
REVISION_ORDER = ("fetched_at", "page_id", "record_no")


def parse_responses(pages_df: DataFrame) -> DataFrame:
    """Parse pages into one row per record, with its source metadata.

    A page without records yields one row with a null ``record_no``. ``reason`` says why a row
    cannot be loaded: its body is missing or malformed, or it has no id.
    """
    documents_df = pages_df.withColumn("document", parse_object("body")).select(
        "page_id",
        "fetched_at",
        when(col("body").isNull(), "no_body")
        .when(col("document").isNull(), "malformed_body")
        .alias("reason"),
        objects_at("document", "$.result.records", list(RECORD_KEYS.values())).alias(
            "records"
        ),
    )
    raw_fields = {name: col("record")[key] for name, key in RECORD_KEYS.items()}
    typed_fields = {name: as_integer(value) for name, value in raw_fields.items()} | {
        "month": parse_iso_month(as_string(raw_fields["month"])),
        "vehicle_class": as_string(raw_fields["vehicle_class"]),
    }
    no_id_reason = when(col("record_no").isNotNull() & col("coe_id").isNull(), "no_id")
    return (
        documents_df.select(
            "*", posexplode_outer("records").alias("record_no", "record")
        )
        .withColumns(typed_fields)
        .select(
            *REVISION_ORDER,
            *RECORD_FIELDS,
            coalesce("reason", no_id_reason).alias("reason"),
        )
    )


def current_records(parsed: DataFrame) -> DataFrame:
    """Return the latest version of every record that has an id."""
    valid_df = parsed.where(col("coe_id").isNotNull()).drop("reason")
    return get_latest_per_key(valid_df, ["coe_id"], REVISION_ORDER)


def get_rejected_records(parsed: DataFrame) -> DataFrame:
    """Return the distinct rejected responses and records to quarantine."""
    return parsed.where(col("reason").isNotNull()).distinct()
