"""DuckDB equivalents of the model name queries that have exact results."""

from forecourt.plans.common_sql import CARS_CTE, EMBEDDINGS_CTE, WHITESPACE_CHARS

MODEL_NAME_COUNTS = f"""
WITH {CARS_CTE}
SELECT name, row_number() OVER (ORDER BY name) - 1 AS name_code, count(*) AS cars,
    count(DISTINCT car_model) AS spellings
FROM cars GROUP BY name
"""

MODEL_NAME_EMBEDDINGS = f"WITH {EMBEDDINGS_CTE} SELECT * FROM embeddings_by_name"

MODEL_NAME_TFIDF = f"""
WITH {CARS_CTE},
names AS (
    SELECT name, count(*) AS uses, regexp_extract_all(name, '[^{WHITESPACE_CHARS}]{{2,}}') AS tokens
    FROM cars GROUP BY name
),
occurrences AS (
    SELECT name, uses,
        unnest(tokens || [tokens[i] || ' ' || tokens[i + 1] FOR i IN range(1, len(tokens))]) AS term
    FROM names
),
terms AS (
    SELECT name, term, count(*) AS term_count,
        (sum(uses) OVER (PARTITION BY term))::BIGINT AS document_count
    FROM occurrences GROUP BY name, uses, term
),
unscaled AS (
    SELECT *, term_count * (ln((1 + (SELECT count(*) FROM cars)) / (1 + document_count)) + 1) AS raw
    FROM terms
)
SELECT name, term, term_count, document_count,
    raw / sqrt(sum(raw * raw) OVER (PARTITION BY name)) AS weight
FROM unscaled
"""
