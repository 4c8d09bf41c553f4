"""DuckDB reference SQL for the chart queries with exact results."""

from forecourt.operators.charts import SELECTED_BRANDS, STUDIED_BRANDS
from forecourt.plans.common_sql import (
    CARS_CTE,
    EMBEDDING_COLUMNS,
    EMBEDDINGS_CTE,
    normalise_sql,
)
from forecourt.schemas import MEASURES


def _histogram_sql(source_sql: str, columns: str, bins: str = "50") -> str:
    """Build a histogram query; ``source_sql`` selects ``label`` and ``value`` from ``cars``."""
    return f"""
    WITH {CARS_CTE},
    series AS (SELECT label, value::DOUBLE AS value FROM ({source_sql})),
    extents AS (
        SELECT label, min(value) AS low, max(value) AS high, ({bins})::BIGINT AS n
        FROM series GROUP BY label
    ),
    counts AS (
        SELECT label, count(*) AS found,
            CASE WHEN high = low THEN 0
                ELSE least(floor((value - low) * n / (high - low)), n - 1) END AS bin
        FROM series JOIN extents USING (label) GROUP BY ALL
    ),
    axes AS (SELECT *, unnest(range(CASE WHEN high = low THEN 1 ELSE n END)) AS bin FROM extents),
    bars AS (
        SELECT label, bin::INTEGER AS bin, low + (high - low) * axes.bin / n AS bin_start,
            low + (high - low) * (axes.bin + 1) / n AS bin_end, coalesce(found, 0) AS cars
        FROM axes LEFT JOIN counts USING (label, bin)
    )
    SELECT {columns} FROM bars"""


def _box_plot_sql(source_sql: str) -> str:
    """Build box plot CTEs; ``source_sql`` selects ``chart``, ``label`` and ``price``."""
    return f"""{CARS_CTE},
    prices AS ({source_sql}),
    quartiles AS (
        SELECT chart, label, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.5) AS median,
            quantile_cont(price, 0.75) AS q3,
            q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
        FROM prices GROUP BY chart, label
    ),
    boxes AS (
        SELECT chart, label, count(*) AS cars, q1, median, q3,
            min(price) FILTER (price BETWEEN low AND high) AS whisker_low,
            max(price) FILTER (price BETWEEN low AND high) AS whisker_high,
            count(*) FILTER (price NOT BETWEEN low AND high) AS outliers
        FROM prices JOIN quartiles USING (chart, label) GROUP BY ALL
    )"""


_BARS = "bin, bin_start, bin_end, cars"
_DEREG_CAP = "(SELECT quantile_cont(dereg_value, 0.99) FROM cars)"

PRICE_HISTOGRAM = _histogram_sql(
    """SELECT 'linear' AS label, price AS value FROM cars
    UNION ALL SELECT 'log10', log10(price) FROM cars WHERE price > 0""",
    f"label AS axis, {_BARS}",
)

AGE_HISTOGRAM = _histogram_sql(
    "SELECT '' AS label, car_age AS value FROM cars",
    _BARS,
    bins="greatest(max(value), 1)",
)

MILEAGE_HISTOGRAM = _histogram_sql(
    """SELECT 'linear' AS label, mileage AS value FROM cars WHERE mileage <= 300000
    UNION ALL SELECT 'log10', log10(mileage + 1) FROM cars WHERE mileage BETWEEN 0 AND 300000""",
    f"label AS axis, {_BARS}",
)

DEREG_HISTOGRAM = _histogram_sql(
    f"SELECT '' AS label, dereg_value AS value FROM cars WHERE dereg_value <= {_DEREG_CAP}",
    f"{_BARS}, {_DEREG_CAP} AS cap",
)

MEASURE_HISTOGRAMS = _histogram_sql(
    " UNION ALL ".join(
        f"SELECT '{name}' AS label, {name} AS value FROM cars" for name in MEASURES
    ),
    f"label AS measure, {_BARS}",
)

BRAND_OPTIONS = f"""
WITH {CARS_CTE},
brands AS (SELECT brand, count(*) AS cars, {normalise_sql("brand")} AS brand_key FROM cars GROUP BY 1)
SELECT brand, (row_number() OVER (ORDER BY brand))::INTEGER AS place, cars, brand_key,
    count(*) OVER (PARTITION BY brand_key) AS spellings
FROM brands
"""

PRICE_SCATTER_GRID = f"""
WITH {CARS_CTE},
points AS (
    SELECT measure, x::DOUBLE AS x, price AS y
    FROM cars UNPIVOT (x FOR measure IN (mileage, engine_capacity_cc, car_age))
),
extents AS (
    SELECT measure, min(x) AS x_low, max(x) - min(x) AS x_span,
        min(y) AS y_low, max(y) - min(y) AS y_span
    FROM points GROUP BY measure
),
cells AS (
    SELECT extents.*,
        least(coalesce(floor((x - x_low) * 50 / nullif(x_span, 0)), 0), 49)::INTEGER AS x_bin,
        least(coalesce(floor((y - y_low) * 50 / nullif(y_span, 0)), 0), 49)::INTEGER AS y_bin
    FROM points JOIN extents USING (measure)
)
SELECT measure, x_bin, y_bin, x_low + x_span * x_bin / 50 AS x_start,
    y_low + y_span * y_bin / 50 AS y_start, count(*) AS cars
FROM cells GROUP BY ALL
"""

PRICE_TREND_LINES = f"""
WITH {CARS_CTE},
chosen AS (
    SELECT 'All' AS selection, * FROM cars
    UNION ALL SELECT 'Selected', * FROM cars WHERE brand IN {SELECTED_BRANDS}
)
SELECT selection, 'price_by_engine' AS chart, engine_capacity_cc AS x, count(*) AS cars,
    avg(price) AS mean_value
FROM chosen GROUP BY ALL
UNION ALL
SELECT selection, 'price_by_age', car_age, count(*), avg(price) FROM chosen GROUP BY ALL
UNION ALL
SELECT selection, 'depreciation_by_age', car_age, count(*), avg(depreciation_per_year)
FROM chosen GROUP BY ALL
"""

TOP_BRAND_PRICE_BOXES = f"""
WITH {_box_plot_sql("SELECT '' AS chart, brand AS label, price FROM cars")}
SELECT label AS brand, (row_number() OVER (ORDER BY median DESC, label))::INTEGER AS place,
    * EXCLUDE (chart, label)
FROM (SELECT * FROM boxes ORDER BY cars DESC, label LIMIT 15)
"""

FUEL_PRICE_BOXES = f"""
WITH {_box_plot_sql("SELECT '' AS chart, fuel_type AS label, price FROM cars")}
SELECT label AS fuel_type, * EXCLUDE (chart, label) FROM boxes
"""

_EXPLORED_GROUPS = f"""
    SELECT 'owners' AS chart, no_of_owners::VARCHAR AS label, price FROM cars
    UNION ALL SELECT 'brand', brand, price FROM cars
    UNION ALL SELECT 'selected', brand, price FROM cars WHERE brand IN {STUDIED_BRANDS}"""

EXPLORATION_PRICE_BOXES = f"WITH {_box_plot_sql(_EXPLORED_GROUPS)} SELECT * FROM boxes"

PRICE_OUTLIERS = f"""
WITH {_box_plot_sql("SELECT '' AS chart, vehicle_type AS label, price FROM cars")}
SELECT id, scraped_datetime, vehicle_type, price,
    CASE WHEN price < low THEN 'low' ELSE 'high' END AS side,
    CASE WHEN price < low THEN low ELSE high END AS fence
FROM cars JOIN quartiles ON vehicle_type = label WHERE price NOT BETWEEN low AND high
"""

_CHEAPER_CARS = """(
    SELECT * FROM cars WHERE price <= (SELECT quantile_cont(price, 0.95) FROM cars)
)"""

OWNER_PRICE_OUTLIERS = f"""
WITH {_box_plot_sql(f"SELECT '' AS chart, no_of_owners AS label, price FROM {_CHEAPER_CARS}")}
SELECT id, scraped_datetime, no_of_owners, price,
    CASE WHEN price < low THEN 'low' ELSE 'high' END AS side,
    CASE WHEN price < low THEN low ELSE high END AS fence
FROM {_CHEAPER_CARS} JOIN quartiles ON no_of_owners = label WHERE price NOT BETWEEN low AND high
"""

PEARSON_MATRIX = f"""
WITH {CARS_CTE}, {EMBEDDINGS_CTE},
numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS car, price,
        {", ".join(f"{name}::DOUBLE AS {name}" for name in MEASURES)}, {EMBEDDING_COLUMNS}
    FROM cars JOIN embeddings_by_name USING (name)
),
cells AS (UNPIVOT numbered ON COLUMNS(* EXCLUDE (car)) INTO NAME variable VALUE value)
SELECT a.variable AS column_a, b.variable AS column_b, corr(a.value, b.value) AS correlation
FROM cells a JOIN cells b USING (car) GROUP BY 1, 2
HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
"""

TOP_BRAND_COUNTS = f"""
WITH {CARS_CTE}
SELECT brand, (row_number() OVER (ORDER BY count(*) DESC, brand))::INTEGER AS place,
    count(*) AS cars
FROM cars GROUP BY brand QUALIFY place <= 10
"""

COLOR_SHARES = f"""
WITH {CARS_CTE},
common AS (SELECT color FROM cars GROUP BY color ORDER BY count(*) DESC, color LIMIT 6),
shown AS (
    SELECT CASE WHEN color IN (SELECT color FROM common) THEN color ELSE 'Others' END AS color
    FROM cars
)
SELECT color, count(*) AS cars, count(*) / (SELECT count(*) FROM shown) AS share
FROM shown GROUP BY color
"""
