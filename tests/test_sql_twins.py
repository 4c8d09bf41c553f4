"""Parity tests between Spark queries and their DuckDB reference SQL, including edge cases."""

import importlib
import importlib.util
from datetime import date, datetime

import pytest

from forecourt.operators import correlation, embeddings, ordering
from forecourt.plans.catalog import get_named_queries
from tests.support import assert_same_rows, run_duckdb, make_listing, write_tables

QUERIES = get_named_queries()


def _find_reference_sql(name):
    module_name = f"{QUERIES[name].__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(importlib.import_module(module_name), name.upper(), None)
    return None


REFERENCE_SQL = {name: sql for name in QUERIES if (sql := _find_reference_sql(name))}
LISTING_QUERIES = [
    name for name, sql in REFERENCE_SQL.items() if "FROM used_car" in sql
]


def assert_matches_sql(spark, folder, name):
    actual = QUERIES[name](spark, folder)
    expected = run_duckdb(folder, REFERENCE_SQL[name])
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    """Write edge-case listings: a hot key, ties, values on bin edges, zeros and unusual strings."""
    rows = [
        make_listing(1, price=1000 * (n % 51), mileage=6000 * n, dereg_value=n)
        for n in range(101)
    ]
    rows += [
        make_listing(n, brand=f"B{n % 17}", color=f"C{n % 8}", price=n)
        for n in range(2, 60)
    ]
    rows += [
        *[make_listing(70, color="Others")] * 3,
        make_listing(71, car_model="", brand="", color="-", price=0, mileage=0),
        make_listing(
            72, car_model=" Élan\t2.0A !\u00a0", brand="K.V.R.", manufactured_year=2027
        ),
        make_listing(
            73, car_model="alpha alpha a alpha 限定版 ★", brand="kvr\n", mileage=-5
        ),
        make_listing(74, car_model="Alpha Anti", vehicle_type="Van", no_of_owners=0),
        make_listing(
            74,
            car_model="Alpha Anti",
            vehicle_type="Van",
            no_of_owners=0,
            listing_url="/x",
        ),
        make_listing(75, fuel_type="Electric", engine_capacity_cc=None),
        make_listing(76, fuel_type="electric", engine_capacity_cc=None),
        make_listing(77, fuel_type=None, scraped_datetime=None),
        make_listing(77, fuel_type="Unknown", active=False),
        make_listing(
            78,
            scraped_datetime=datetime(2025, 2, 28, 23, 59),
            posted_datetime=date(2025, 3, 1),
        ),
        make_listing(79, active=None, price=None),
        make_listing(80, brand="\U0001d400", price=9_000_000),
        make_listing(81, brand="\uff21", mileage=300_000),
    ]
    alpha_weights = [float(i % 3) - 0.5 for i in range(16)]
    vectors = [
        {"word": "alpha", "weights": alpha_weights},
        {"word": "anti", "weights": [-weight for weight in alpha_weights]},
        {"word": "élan", "weights": [0.25 * i for i in range(16)]},
    ]
    return write_tables(
        tmp_path_factory.mktemp("awkward"), used_car=rows, word_vectors=vectors
    )


@pytest.fixture(scope="module")
def one_car_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("one_car"), used_car=[make_listing(1)])


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_matches_sql_on_input_tables(spark, data_dir, name):
    assert_matches_sql(spark, data_dir, name)


@pytest.mark.parametrize("name", LISTING_QUERIES)
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "brand_options",
        "category_counts",
        "cleaned_table_build",
        "dereg_histogram",
        "exploration_price_boxes",
        "model_name_counts",
        "one_hot_layout",
        "spearman_matrix",
    ],
)
def test_matches_sql_on_large_table_code_paths(spark, awkward_dir, monkeypatch, name):
    monkeypatch.setattr(
        ordering, "SLICE_ROWS", 2 if name == "model_name_counts" else 15
    )
    monkeypatch.setattr(embeddings, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(correlation, "BROADCAST_RANKS", 10)
    assert_matches_sql(spark, awkward_dir, name)


@pytest.mark.parametrize(
    "name",
    [
        "age_histogram",
        "dereg_histogram",
        "fuel_price_boxes",
        "one_hot_layout",
        "pearson_matrix",
        "price_scatter_grid",
        "spearman_matrix",
        "standard_scaling",
    ],
)
def test_matches_sql_with_zero_variance(spark, one_car_dir, name):
    assert_matches_sql(spark, one_car_dir, name)


@pytest.mark.parametrize(
    "name", [name for name in REFERENCE_SQL if name != "spearman_matrix"]
)
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(spark, empty_dir, name)


def test_spearman_matrix_is_all_null_for_empty_input(spark, empty_dir):
    matrix = QUERIES["spearman_matrix"](spark, empty_dir).collect()
    assert [row.correlation for row in matrix] == [None] * 121
