"""DuckDB queries for the expected output of selected streams after all input is processed."""

from forecourt.plans.common_sql import CARS_CTE, COE_FIELDS, COE_RECORDS_CTE

STREAM_COE_RECORDS = (
    f"WITH {COE_RECORDS_CTE} SELECT {COE_FIELDS}, fetched_at FROM current_records"
)

STREAM_LISTING_STATE = """
SELECT used_car_id, count(*) OVER listing AS scrapes,
    min(scraped_datetime) OVER listing AS first_scraped,
    max(scraped_datetime) OVER listing AS last_scraped, price, active
FROM used_car
WINDOW listing AS (PARTITION BY used_car_id)
QUALIFY row_number() OVER (
    PARTITION BY used_car_id
    ORDER BY scraped_datetime DESC NULLS LAST, price DESC NULLS LAST, active DESC NULLS LAST
) = 1
"""

STREAM_PRICE_TREND = f"""
WITH {CARS_CTE}
SELECT brand, car_age, count(*) AS cars, avg(price) AS mean_price,
    avg(depreciation_per_year) AS mean_depreciation
FROM cars GROUP BY brand, car_age
"""
