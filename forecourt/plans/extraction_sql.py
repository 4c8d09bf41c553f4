"""DuckDB reference SQL for the extraction query that parses only JSON."""

from forecourt.plans.common_sql import COE_FIELDS, COE_RECORDS_CTE

COE_API_RECORDS = (
    f"WITH {COE_RECORDS_CTE} SELECT page_id, record_no, {COE_FIELDS} FROM coe_records"
)
