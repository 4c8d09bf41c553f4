"""DuckDB reference SQL for the crawl query that needs no HTML parsing."""

CRAWL_PLAN_COVERAGE = """
WITH plan AS (
    SELECT 'https://cars.example/used_cars/listing.php?BRSR=' || skipped || '&RPG=100' AS url
    FROM range(0, 1000, 100) AS offsets(skipped)
),
urls AS (SELECT url FROM plan UNION SELECT url FROM index_pages WHERE contains(url, 'BRSR='))
SELECT url, url IN (SELECT url FROM plan) AS planned,
    try_cast(regexp_extract(url, '[?&]BRSR=([0-9]+)(&|#|$)', 1) AS BIGINT) AS page_offset,
    count(DISTINCT page_id) AS fetches,
    count(DISTINCT page_id) FILTER (contains(html, 'styles_text_link__wBaHL')) AS usable_fetches,
    max(fetched_at) AS last_fetched_at
FROM urls LEFT JOIN index_pages USING (url) GROUP BY url
"""
