"""DuckDB reference SQL for the load queries that need no HTML or CSV parsing."""

from forecourt.plans.common_sql import COE_FIELDS, COE_RECORDS_CTE
from forecourt.schemas import USED_CAR

COE_PRICE_LOAD = f"""
WITH {COE_RECORDS_CTE}
SELECT * FROM coe_price
UNION ALL
SELECT {COE_FIELDS}, TIMESTAMP '2025-07-06' FROM current_records
WHERE coe_id > (SELECT coalesce(max(coe_id), 0) FROM coe_price)
"""

_LATEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST" for name in ("scraped_datetime", *USED_CAR.names)
)

LATEST_LISTING_STATE = f"""
SELECT *, count(*) OVER (PARTITION BY used_car_id) AS versions
FROM (SELECT DISTINCT * FROM used_car)
QUALIFY row_number() OVER (PARTITION BY used_car_id ORDER BY {_LATEST_FIRST}) = 1
"""
