"""DuckDB equivalents of the price request validation and drift queries."""

from forecourt.plans.common_sql import CARS_CTE
from forecourt.schemas import CATEGORIES, MEASURES, PRICE_REQUESTS

_VALIDATION_RULES = {
    "car_model": "car_model IS NOT NULL",
    "registration_date": "registration_date IS NOT NULL",
    "manufactured_year": "manufactured_year BETWEEN 1950 AND 2025",
    "no_of_owners": "no_of_owners >= 1",
    "posted_datetime": "true",
    **{
        name: f"{name} IN (SELECT choice FROM form_options WHERE field_name = '{name}')"
        for name in CATEGORIES
    },
}

_FAILED_FIELD_EXPRS = ", ".join(
    f"CASE WHEN {_VALIDATION_RULES.get(name, f'{name} >= 0')} THEN NULL ELSE '{name}' END"
    for name in PRICE_REQUESTS.names[2:]
)

REQUEST_VALIDATION = f"""
SELECT DISTINCT request_id, failed_fields = '' AS valid, failed_fields
FROM (SELECT request_id, concat_ws(',', {_FAILED_FIELD_EXPRS}) AS failed_fields FROM price_requests)
"""

_MEASURES = ", ".join(f"{name}::DOUBLE AS {name}" for name in MEASURES)

REQUEST_DRIFT = f"""
WITH {CARS_CTE},
forms AS (
    SELECT DISTINCT * REPLACE (coe_left * 30 AS coe_left), 2025 - manufactured_year AS car_age,
        coalesce(requested_at::DATE - posted_datetime, 0) AS days_on_market
    FROM price_requests
    WHERE request_id IN (SELECT request_id FROM ({REQUEST_VALIDATION}) WHERE valid)
),
cells AS (
    UNPIVOT (
        SELECT true AS is_car, {_MEASURES} FROM cars UNION ALL SELECT false, {_MEASURES} FROM forms
    ) ON COLUMNS(* EXCLUDE (is_car)) INTO NAME measure VALUE x
),
sorted AS (
    SELECT measure, list(x ORDER BY x) AS xs, count(*) - 1 AS n FROM cells WHERE is_car GROUP BY 1
),
deciles AS (
    SELECT measure, [
        xs[n * d // 10 + 1] + (xs[(n * d + 9) // 10 + 1] - xs[n * d // 10 + 1]) * (n * d % 10 / 10)
        FOR d IN range(1, 10)
    ] AS edges
    FROM sorted
),
bands AS (
    SELECT measure, count(*) FILTER (is_car) AS cars, count(*) FILTER (NOT is_car) AS requests
    FROM cells LEFT JOIN deciles USING (measure)
    GROUP BY measure, len([edge FOR edge IN edges IF x > edge])
),
shares AS (
    SELECT *, (cars + 0.5) / sum(cars + 0.5) OVER (PARTITION BY measure) AS p,
        (requests + 0.5) / sum(requests + 0.5) OVER (PARTITION BY measure) AS q
    FROM bands
),
indexes AS (
    SELECT measure, sum(cars)::BIGINT AS cars, sum(requests)::BIGINT AS requests,
        CASE WHEN sum(cars) > 0 AND sum(requests) > 0 THEN sum((q - p) * ln(q / p)) END
            AS stability_index
    FROM shares GROUP BY measure
)
SELECT *, stability_index > 0.25 AS shifted FROM indexes
"""
