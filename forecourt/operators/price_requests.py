"""Validate price estimate requests and convert them to listing features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, when, zeroifnull

from forecourt.functions.parsing import DAYS_PER_MONTH
from forecourt.operators.cleaning import AS_OF_YEAR, car_age, days_on_market
from forecourt.schemas import CATEGORIES, PRICE_REQUESTS, LONG

FORM_FIELDS = tuple(PRICE_REQUESTS.names[2:])
OPTIONAL_FIELDS = ("posted_datetime",)
EARLIEST_YEAR = 1950


def _is_valid_field(name: str, options: DataFrame, as_of_year: int) -> Column:
    value = col(name)
    if name in CATEGORIES:
        return value.isin(options.where(col("field_name") == name).select("choice"))
    if name == "manufactured_year":
        return value.between(EARLIEST_YEAR, as_of_year)
    if PRICE_REQUESTS[name].dataType == LONG:
        return value >= (1 if name == "no_of_owners" else 0)
    return value.isNotNull()


def validate(
    requests: DataFrame, options: DataFrame, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Add ``failed_fields`` (null, out of range or not in ``options``) and a ``valid`` flag."""
    # Test with IN so Spark can hash-join the options; NOT IN would need a nested loop join.
    failures = [
        when(_is_valid_field(name, options, as_of_year), None).otherwise(name)
        for name in FORM_FIELDS
        if name not in OPTIONAL_FIELDS
    ]
    validated_df = requests.withColumn("failed_fields", concat_ws(",", *failures))
    return validated_df.withColumn("valid", col("failed_fields") == "")


def to_listing_features(requests: DataFrame, as_of_year: int) -> DataFrame:
    """Derive the numeric listing features for each request.

    Requests give the remaining COE term in months, while listings use days. The conversion uses
    a decimal so it cannot overflow. A missing posted date is treated as the request date, giving
    zero days on market.
    """
    return requests.withColumns(
        {
            "coe_left": col("coe_left").cast("decimal(19,0)") * DAYS_PER_MONTH,
            "car_age": car_age(as_of_year),
            "days_on_market": zeroifnull(days_on_market("requested_at")),
        }
    )
