"""DuckDB equivalents of the data quality queries."""

from forecourt.plans.common_sql import CARS_CTE, WHITESPACE_CHARS, normalise_sql
from forecourt.schemas import CATEGORIES, USED_CAR

_IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in USED_CAR.names)

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{field.name}' AS column_name, {ordinal} AS ordinal,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS total_rows,
        count(*) - count({field.name}) AS null_rows,
        count(DISTINCT {field.name}) AS distinct_values, count(DISTINCT {field.name}) > 1 AS varies
    FROM used_car""" for ordinal, field in enumerate(USED_CAR, start=1))

CLEANING_FUNNEL = f"""
WITH copies AS (SELECT *, count(*) AS copies, {_IS_COMPLETE} AS complete FROM used_car GROUP BY ALL)
SELECT coalesce(fuel_type, 'Unknown') AS fuel_type, sum(copies)::BIGINT AS stored_rows,
    coalesce(sum(copies) FILTER (complete), 0)::BIGINT AS complete_rows,
    count(*) FILTER (complete) AS distinct_rows,
    count(*) FILTER (complete AND active) AS active_rows,
    count(DISTINCT used_car_id) FILTER (complete AND active) AS listings,
    active_rows / stored_rows AS kept_share
FROM copies GROUP BY 1
"""

COMPLETE_CASES_WITH_ELECTRIC = """
SELECT * EXCLUDE (listing_url, active) FROM (
    SELECT DISTINCT * FROM used_car
    WHERE COLUMNS(* EXCLUDE (engine_capacity_cc)) IS NOT NULL AND active
        AND (engine_capacity_cc IS NOT NULL OR fuel_type = 'Electric')
)
"""

LISTING_PREVIEW = f"""
WITH {CARS_CTE}
SELECT (row_number() OVER (ORDER BY {", ".join(USED_CAR.names)}))::INTEGER AS place,
    {", ".join(USED_CAR.names[:16])}
FROM kept QUALIFY place <= 5
"""

CATEGORY_COUNTS = f"""
WITH counts AS (
    SELECT column_name, coalesce(value, 'Unknown') AS category, count(*) AS row_count
    FROM used_car UNPIVOT INCLUDE NULLS (value FOR column_name IN ({", ".join(CATEGORIES)}))
    GROUP BY ALL
)
SELECT *, row_count / (SELECT count(*) FROM used_car) AS share,
    (row_number() OVER (PARTITION BY column_name ORDER BY row_count DESC, category))::INTEGER
        AS place
FROM counts
"""

IMPLAUSIBLE_LISTINGS = f"""
SELECT used_car_id, scraped_datetime, finding, bool_or(kept) AS reaches_training FROM (
    UNPIVOT (
        SELECT used_car_id, scraped_datetime, {_IS_COMPLETE} AND active AS kept,
            price <= 0 AS no_price,
            price > 0 AND price < dereg_value AS price_below_refund,
            mileage <= 0 AS no_mileage, no_of_owners < 1 AS no_owner,
            year(registration_date) < manufactured_year AS registered_before_made,
            scraped_datetime < posted_datetime AS scraped_before_posted,
            updated_datetime < posted_datetime AS updated_before_posted
        FROM used_car
    ) ON COLUMNS(* EXCLUDE (used_car_id, scraped_datetime, kept)) INTO NAME finding VALUE holds
) WHERE holds GROUP BY ALL
"""

BRAND_ALIASES = f"""
WITH {CARS_CTE},
spellings AS (
    SELECT brand, count(*) AS cars, {normalise_sql("brand")} AS level FROM cars GROUP BY brand
)
SELECT brand, cars, first(brand) OVER alike AS usual_spelling,
    level <> first(level) OVER alike AS split_in_training
FROM spellings
WINDOW alike AS (PARTITION BY regexp_replace(level, '[{WHITESPACE_CHARS}]', '', 'g') ORDER BY cars DESC, brand)
"""
