"""Warehouse and input table schemas, and the categorical and continuous listing columns."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
TEXT = StringType()
MONEY = DecimalType(38, 9)
DATE = DateType()
TIMESTAMP = TimestampNTZType()
BOOLEAN = BooleanType()


def _build_schema(**columns: DataType) -> StructType:
    """Build a schema in which every column except the first is nullable."""
    return StructType(
        [
            StructField(name, data_type, nullable=index > 0)
            for index, (name, data_type) in enumerate(columns.items())
        ]
    )


# Listing attributes, in warehouse column order.
_LISTING_COLUMNS = {
    "listing_url": TEXT,
    "car_model": TEXT,
    "brand": TEXT,
    "color": TEXT,
    "fuel_type": TEXT,
    "price": MONEY,
    "depreciation_per_year": MONEY,
    "registration_date": DATE,
    "coe_left": LONG,
    "mileage": LONG,
    "manufactured_year": LONG,
    "road_tax_per_year": MONEY,
    "transmission": TEXT,
    "dereg_value": MONEY,
    "omv": MONEY,
    "coe_value": MONEY,
    "arf": MONEY,
    "engine_capacity_cc": LONG,
    "power": LONG,
    "curb_weight": LONG,
    "no_of_owners": LONG,
    "vehicle_type": TEXT,
    "scraped_datetime": TIMESTAMP,
    "posted_datetime": DATE,
    "updated_datetime": DATE,
    "active": BOOLEAN,
}

USED_CAR = _build_schema(used_car_id=LONG, **_LISTING_COLUMNS)

NEW_CAR = _build_schema(
    new_car_id=LONG,
    external_id=TEXT,
    **{
        **_LISTING_COLUMNS,
        "coe_left": TEXT,
        "posted_datetime": TIMESTAMP,
        "updated_datetime": TIMESTAMP,
    },
)

COE_PRICE = _build_schema(
    coe_id=LONG,
    month=DATE,
    bidding_no=LONG,
    vehicle_class=TEXT,
    quota=LONG,
    bids_success=LONG,
    bids_received=LONG,
    premium=LONG,
    timestamp=TIMESTAMP,
)

PRICE_REQUESTS = _build_schema(
    request_id=LONG,
    requested_at=TIMESTAMP,
    car_model=TEXT,
    brand=TEXT,
    color=TEXT,
    fuel_type=TEXT,
    transmission=TEXT,
    vehicle_type=TEXT,
    registration_date=DATE,
    manufactured_year=LONG,
    coe_left=LONG,
    mileage=LONG,
    no_of_owners=LONG,
    posted_datetime=DATE,
    engine_capacity_cc=LONG,
    power=LONG,
    curb_weight=LONG,
    depreciation_per_year=LONG,
    road_tax_per_year=LONG,
    dereg_value=LONG,
    omv=LONG,
    coe_value=LONG,
    arf=LONG,
)

WORD_VECTORS = _build_schema(word=TEXT, weights=ArrayType(FloatType()))

WAREHOUSE_TABLES = {"new_car": NEW_CAR, "used_car": USED_CAR, "coe_price": COE_PRICE}

INPUT_TABLES = {
    "used_car": USED_CAR,
    "coe_price": COE_PRICE,
    "index_pages": _build_schema(
        page_id=LONG, url=TEXT, fetched_at=TIMESTAMP, html=TEXT
    ),
    "listing_pages": _build_schema(
        page_id=LONG, url=TEXT, fetched_at=TIMESTAMP, html=TEXT
    ),
    "landed_batches": _build_schema(file_name=TEXT, landed_at=TIMESTAMP, csv_text=TEXT),
    "coe_api_pages": _build_schema(
        page_id=LONG, page_offset=LONG, fetched_at=TIMESTAMP, body=TEXT
    ),
    "price_requests": PRICE_REQUESTS,
    "form_options": _build_schema(field_name=TEXT, choice=TEXT),
    "word_vectors": WORD_VECTORS,
}

CATEGORIES = ("brand", "color", "fuel_type", "transmission", "vehicle_type")

# Continuous features that are scaled and reduced to principal components.
MEASURES = (
    "depreciation_per_year",
    "coe_left",
    "mileage",
    "dereg_value",
    "omv",
    "coe_value",
    "arf",
    "car_age",
    "days_on_market",
    "road_tax_per_year",
    "engine_capacity_cc",
    "power",
    "curb_weight",
)
