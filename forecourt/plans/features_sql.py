"""DuckDB reference SQL for the feature queries that need no eigendecomposition."""

from forecourt.plans.common_sql import (
    CARS_CTE,
    EMBEDDING_COLUMNS,
    EMBEDDINGS_CTE,
    normalise_sql,
)
from forecourt.schemas import CATEGORIES, MEASURES

CLEANED_TABLE_BUILD = f"""
WITH {CARS_CTE}, {EMBEDDINGS_CTE}
SELECT id, brand, color, fuel_type, price, depreciation_per_year, coe_left, mileage,
    road_tax_per_year, transmission, dereg_value, omv, coe_value, arf, engine_capacity_cc, power,
    curb_weight, no_of_owners, vehicle_type, car_age, days_on_market, {EMBEDDING_COLUMNS}
FROM cars JOIN embeddings_by_name USING (name)
"""

EXPLORATION_SNAPSHOTS = "SELECT * FROM used_car WHERE COLUMNS(*) IS NOT NULL"

ONE_HOT_LAYOUT = f"""
WITH {CARS_CTE},
levels AS (
    SELECT column_name, {normalise_sql("value")} AS level, count(*) AS cars
    FROM cars UNPIVOT (value FOR column_name IN ({", ".join(CATEGORIES)})) GROUP BY ALL
),
marked AS (
    SELECT *, level = min(level) OVER (PARTITION BY column_name) AS is_reference FROM levels
)
SELECT *, column_name || '_' || level AS indicator, replace(indicator, ' ', '_') AS safe_indicator,
    (row_number() OVER (ORDER BY list_position({list(CATEGORIES)}, column_name), level) - 1)
        ::INTEGER AS indicator_no
FROM marked WHERE NOT is_reference
UNION ALL
SELECT *, NULL, NULL, NULL FROM marked WHERE is_reference
"""

_Z_SCORES = ", ".join(
    f"coalesce(({name} - avg({name}) OVER ()) / nullif(stddev_pop({name}) OVER (), 0), 0)"
    f" AS z_{name}"
    for name in MEASURES
)

STANDARD_SCALING = f"WITH {CARS_CTE} SELECT id, scraped_datetime, {_Z_SCORES} FROM cars"

SPEARMAN_MATRIX = f"""
WITH {CARS_CTE},
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS car, coe_left, mileage, dereg_value, omv, coe_value, car_age,
        days_on_market, engine_capacity_cc, power, curb_weight, no_of_owners
    FROM cars
),
ranks AS (
    SELECT car, variable, rank() OVER (PARTITION BY variable ORDER BY value)
        + (count(*) OVER (PARTITION BY variable, value) - 1) / 2 AS place
    FROM (UNPIVOT numbered ON COLUMNS(* EXCLUDE (car)) INTO NAME variable VALUE value)
)
SELECT a.variable AS column_a, b.variable AS column_b,
    CASE WHEN min(a.place) < max(a.place) AND min(b.place) < max(b.place)
        THEN corr(a.place, b.place) END AS correlation
FROM ranks a JOIN ranks b USING (car) GROUP BY 1, 2
"""
