"""Helpers to build test tables, run DuckDB queries and compare results ignoring row order."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.plans.common_sql import CARS_CTE
from forecourt.schemas import INPUT_TABLES, MONEY, USED_CAR


def make_listing(used_car_id, **overrides):
    """Build a complete, active ``used_car`` row with optional column overrides."""
    row = {
        "used_car_id": used_car_id,
        "listing_url": f"https://cars.example/used_cars/info.php?ID={used_car_id}&DL=1",
        "car_model": "Torvane Alpha 1.5A",
        "brand": "TORVANE",
        "color": "White",
        "fuel_type": "Petrol",
        "price": 50_000,
        "depreciation_per_year": 10_000,
        "registration_date": date(2020, 1, 2),
        "coe_left": 1800,
        "mileage": 60_000,
        "manufactured_year": 2019,
        "road_tax_per_year": 700,
        "transmission": "Auto",
        "dereg_value": 30_000,
        "omv": 20_000,
        "coe_value": 40_000,
        "arf": 20_000,
        "engine_capacity_cc": 1500,
        "power": 90,
        "curb_weight": 1200,
        "no_of_owners": 1,
        "vehicle_type": "SUV",
        "scraped_datetime": datetime(2025, 3, 10, 8, 30),
        "posted_datetime": date(2025, 3, 1),
        "updated_datetime": date(2025, 3, 2),
        "active": True,
    } | overrides
    for field in USED_CAR:
        if field.dataType == MONEY and row[field.name] is not None:
            row[field.name] = Decimal(str(row[field.name]))
    return row


def write_table(path, name, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(INPUT_TABLES[name])), path
    )


def write_tables(folder, **tables):
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in INPUT_TABLES:
        write_table(f"{folder}/{name}.parquet", name, tables.get(name, []))
    return str(folder)


def table_rows(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def deduplicate_by_key(rows, key):
    return list({row[key]: row for row in rows}.values())


def run_duckdb(folder, sql):
    """Run a DuckDB query against the input tables in ``folder`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def read_expected_cars(folder):
    """Evaluate the reference ``cars`` CTE in DuckDB and return a pandas DataFrame."""
    return run_duckdb(folder, f"WITH {CARS_CTE} SELECT * FROM cars").to_pandas()


def collect_rows(result):
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def _is_close(left, right):
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(values):
    def round_floats(value):
        if isinstance(value, list):
            return [round_floats(item) for item in value]
        return round(value, 6) if isinstance(value, float) else value

    return [(value is not None, round_floats(value)) for value in values]


def assert_same_rows(actual, expected):
    """Assert rows match in any order, counting duplicates. ``expected`` may have extra columns."""
    actual, expected = collect_rows(actual), collect_rows(expected)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    columns = list(actual[0]) if actual else []
    sorted_rows = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_rows):
        differences = {
            c: (a, e)
            for c, a, e in zip(columns, actual_row, expected_row)
            if not _is_close(a, e)
        }
        assert (
            not differences
        ), f"row {actual_row[:2]} differs (found, expected): {differences}"


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
