"""DuckDB reference SQL for the market queries."""

from forecourt.plans.common_sql import normalise_sql, strip_sql
from forecourt.schemas import COE_PRICE

LISTING_PRICE_CHANGES = """
SELECT used_car_id, scraped_datetime AS seen_at,
    lag(price) OVER (PARTITION BY used_car_id ORDER BY scraped_datetime) AS old_price,
    price AS new_price, price / old_price - 1 AS change
FROM (
    SELECT used_car_id, scraped_datetime, max(price)::DOUBLE AS price FROM used_car
    WHERE scraped_datetime IS NOT NULL AND price > 0 GROUP BY ALL
)
QUALIFY price <> old_price
"""

BRAND_TIME_TO_SALE = f"""
WITH histories AS (
    SELECT last(brand ORDER BY scraped_datetime NULLS FIRST, brand)
            FILTER (brand IS NOT NULL) AS maker,
        coalesce(bool_or(NOT active), false) AS is_sold,
        (min(scraped_datetime) FILTER (NOT active))::DATE - min(posted_datetime) AS days
    FROM used_car GROUP BY used_car_id
)
SELECT {normalise_sql("coalesce(maker, 'Unknown')")} AS brand, count(*) AS listings,
    count(*) FILTER (is_sold) AS sold, avg(is_sold::INTEGER) AS sold_share,
    quantile_cont(days, 0.25) FILTER (days >= 0) AS q1_days,
    quantile_cont(days, 0.5) FILTER (days >= 0) AS median_days,
    quantile_cont(days, 0.75) FILTER (days >= 0) AS q3_days
FROM histories GROUP BY 1
"""

WEEKLY_LISTING_SUPPLY = """
WITH openings AS (
    SELECT date_trunc('week', min(posted_datetime))::DATE AS week,
        first(price::DOUBLE ORDER BY scraped_datetime NULLS LAST, price) FILTER (price > 0) AS asked
    FROM used_car GROUP BY used_car_id
)
SELECT week, count(*) AS listings, avg(asked) AS mean_price, quantile_cont(asked, 0.25) AS q1,
    quantile_cont(asked, 0.5) AS median, quantile_cont(asked, 0.75) AS q3
FROM openings GROUP BY week
"""

_LAST_LOADED_FIRST = ", ".join(
    f'"{name}" DESC NULLS LAST' for name in ("timestamp", *COE_PRICE.names)
)

COE_PREMIUM_TREND = f"""
WITH results AS (
    SELECT * FROM coe_price
    QUALIFY row_number() OVER (PARTITION BY coe_id ORDER BY {_LAST_LOADED_FIRST}) = 1
),
monthly AS (
    SELECT {strip_sql("vehicle_class")} AS vehicle_class, month, count(*) AS biddings,
        avg(premium) AS mean_premium,
        sum(bids_received) FILTER (quota IS NOT NULL)
            / nullif(sum(quota) FILTER (bids_received IS NOT NULL), 0) AS bids_per_permit
    FROM results WHERE vehicle_class IS NOT NULL AND month IS NOT NULL GROUP BY 1, 2
)
SELECT monthly.*, monthly.mean_premium / nullif(earlier.mean_premium, 0) - 1 AS change
FROM monthly LEFT JOIN monthly AS earlier ON earlier.vehicle_class = monthly.vehicle_class
    AND earlier.month = monthly.month - INTERVAL 1 MONTH
"""
