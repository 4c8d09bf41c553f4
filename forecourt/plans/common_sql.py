"""Shared SQL fragments for the DuckDB reference queries used in tests.

The queries read each input table through a view of the same name.
"""

from forecourt.schemas import MONEY, USED_CAR

WHITESPACE_CHARS = r"\s\x0B\x85\pZ"


def strip_sql(expr: str) -> str:
    """Build SQL that trims leading and trailing whitespace from ``expr``."""
    return f"regexp_replace({expr}, '^[{WHITESPACE_CHARS}]+|[{WHITESPACE_CHARS}]+$', '', 'g')"


def normalise_sql(expr: str) -> str:
    """Build SQL that lowercases ``expr``, removes punctuation and trims whitespace."""
    return strip_sql(
        rf"regexp_replace(lower({expr}), '[^\pL\pN_{WHITESPACE_CHARS}]', '', 'g')"
    )


_MONEY_AS_DOUBLE = ", ".join(
    f"{field.name}::DOUBLE AS {field.name}"
    for field in USED_CAR
    if field.dataType == MONEY
)

CARS_CTE = f"""
kept AS (SELECT DISTINCT * FROM used_car WHERE COLUMNS(*) IS NOT NULL AND active),
cars AS (
    SELECT * REPLACE ({_MONEY_AS_DOUBLE}), used_car_id AS id, {normalise_sql("car_model")} AS name,
        2025 - manufactured_year AS car_age,
        date_diff('day', posted_datetime, scraped_datetime::DATE) AS days_on_market
    FROM kept
)"""

_WEIGHT_SUMS = ", ".join(
    f"coalesce(sum(weights[{i + 1}]::DOUBLE), 0)" for i in range(16)
)

EMBEDDINGS_CTE = f"""
every_name AS (
    SELECT DISTINCT {normalise_sql("car_model")} AS name FROM used_car WHERE car_model IS NOT NULL
),
name_words AS (
    SELECT name, unnest(regexp_extract_all(name, '[^{WHITESPACE_CHARS}]+')) AS word FROM every_name
),
name_sums AS (
    SELECT name, count(word) AS words, count(weights) AS known_words, [{_WEIGHT_SUMS}] AS total
    FROM every_name LEFT JOIN name_words USING (name) LEFT JOIN word_vectors USING (word)
    GROUP BY name
),
embeddings_by_name AS (
    SELECT name, words, known_words,
        [coalesce(x / nullif(sqrt(list_dot_product(total, total)), 0), 0) FOR x IN total]
            AS embedding
    FROM name_sums
)"""

EMBEDDING_COLUMNS = ", ".join(f"embedding[{i + 1}] AS embedding_{i}" for i in range(16))


def _json_integer_sql(key: str) -> str:
    value_sql = f"replace(json_extract_string(record, '$.{key}'), ',', '')"
    type_sql = f"json_type(record, '$.{key}')"
    return f"""CASE WHEN {type_sql} IN ('BIGINT', 'UBIGINT')
            OR ({type_sql} = 'VARCHAR' AND regexp_full_match({value_sql}, '[0-9]+'))
        THEN try_cast({value_sql} AS BIGINT) END"""


COE_FIELDS = "coe_id, month, bidding_no, vehicle_class, quota, bids_success, bids_received, premium"

COE_RECORDS_CTE = f"""
responses AS (
    SELECT DISTINCT page_id, fetched_at,
        json_extract(CASE WHEN json_valid(body) THEN body END, '$.result.records[*]') AS records
    FROM coe_api_pages
),
raw_records AS (
    SELECT page_id, fetched_at, unnest(records) AS record,
        unnest(range(len(records)))::INTEGER AS record_no
    FROM responses
),
coe_records AS (
    SELECT page_id, fetched_at, record_no, {_json_integer_sql("_id")} AS coe_id,
        try_cast(
            regexp_extract(json_extract_string(record, '$.month'), '^[0-9]{{4}}-[0-9]{{2}}$')
            || '-01' AS DATE
        ) AS month,
        {_json_integer_sql("bidding_no")} AS bidding_no,
        json_extract_string(record, '$.vehicle_class') AS vehicle_class,
        {_json_integer_sql("quota")} AS quota,
        {_json_integer_sql("bids_success")} AS bids_success,
        {_json_integer_sql("bids_received")} AS bids_received,
        {_json_integer_sql("premium")} AS premium
    FROM raw_records
),
current_records AS (
    SELECT * FROM coe_records WHERE coe_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY coe_id ORDER BY fetched_at DESC, page_id DESC, record_no DESC
    ) = 1
)"""
