"""Accuracy tests for density estimates, sketches, samples and splits, checked against NumPy."""

import numpy as np
import pytest

from forecourt.jobs.dashboard import feeds, refresh_dashboard
from forecourt.jobs.training import build_cleaned_table
from forecourt.operators import cleaning, ordering, sampling
from forecourt.operators.charts import SELECTED_BRANDS
from forecourt.operators.distributions import Distribution
from forecourt.operators.moments import compute_moments
from forecourt.plans import charts, charts_sql, quality
from forecourt.plans.common import create_warehouse, read_encoder
from forecourt.plans.common_sql import normalise_sql
from forecourt.session import create_local_dataframe
from tests.support import assert_same_rows, read_expected_cars, run_duckdb


@pytest.fixture(scope="module")
def cars(data_dir):
    return read_expected_cars(data_dir)


def assert_density(curve, values):
    curve = curve.sort_values("point_no")
    values = np.asarray(values, dtype=float)
    if values.min() == values.max():
        assert curve.x.tolist() == [values[0]] and curve.density.isna().all()
        return
    grid = np.linspace(values.min(), values.max(), 128)
    bandwidth = values.std(ddof=1) * len(values) ** -0.2
    kernels = np.exp(-0.5 * ((grid[:, None] - values) / bandwidth) ** 2)
    expected = kernels.mean(axis=1) / bandwidth / np.sqrt(2 * np.pi)
    np.testing.assert_allclose(curve.x, grid, atol=1e-9)
    np.testing.assert_allclose(curve.density, expected, atol=0.001 * expected.max())


def assert_quartiles(group, prices):
    first_row = group.iloc[0]
    assert first_row.cars == len(prices)
    quartiles = np.percentile(prices, [25, 50, 75])
    assert first_row[["q1", "median", "q3"]].tolist() == pytest.approx(quartiles)


def test_measure_densities(spark, data_dir, cars):
    curves = charts.measure_densities(spark, data_dir).toPandas().groupby("measure")
    assert curves.ngroups == 14
    for measure, curve in curves:
        assert_density(curve, cars[measure])


def test_vehicle_type_violins(spark, data_dir, cars):
    violins = (
        charts.vehicle_type_price_violins(spark, data_dir)
        .toPandas()
        .groupby("vehicle_type")
    )
    for vehicle_type, prices in cars.groupby("vehicle_type").price:
        assert_density(violins.get_group(vehicle_type), prices)
        assert_quartiles(violins.get_group(vehicle_type), prices)


def test_owner_violins(spark, data_dir, cars):
    violins = charts.owner_price_violins(spark, data_dir).toPandas().groupby("label")
    trimmed_cars = cars[cars.price <= cars.price.quantile(0.95)]
    for owners, prices in trimmed_cars.groupby("no_of_owners").price:
        violin = violins.get_group(f"{owners} Owners")
        assert_density(violin, prices)
        assert_quartiles(violin, prices)
        assert violin.mean_price.iloc[0] == pytest.approx(prices.mean())


def test_densities_of_edge_case_groups_across_slices(spark, monkeypatch):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 700)
    rng = np.random.default_rng(3)
    groups = {
        "far outliers": [*rng.normal(size=4000), -3000.0, 5000.0],
        "large offset": 1e12 + rng.integers(0, 50, 300),
        "pair": [1.0, 2.0],
        "constant": [7.0] * 5,
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    df = create_local_dataframe(
        spark, [*rows, ("pair", None), (None, 1.0)], "name string, v double"
    )
    curves = (
        Distribution.of(df, "v", ["name"]).densities(128).toPandas().groupby("name")
    )
    for name, values in groups.items():
        assert_density(curves.get_group(name), values)


def test_weighted_moments_are_numerically_stable_and_handle_constant_columns(spark):
    rng = np.random.default_rng(4)
    values = np.column_stack(
        [1e9 + np.sort(rng.normal(size=500)), rng.normal(size=500)]
    )
    weights = rng.integers(1, 9, 500)
    rows = [(a, b, 0.1, int(w)) for (a, b), w in zip(values.tolist(), weights)]
    df = create_local_dataframe(
        spark, [*rows, (None, 1.0, 5.0, 1)], "a double, b double, c double, w long"
    )
    moments = compute_moments(df, ["a", "b", "c"], weight="w")
    expected = np.cov(values.T, fweights=weights, bias=True)
    np.testing.assert_allclose(moments.covariance[:2, :2], expected, atol=1e-6)
    assert (moments.weight, moments.mean[2], moments.std[2]) == (weights.sum(), 0.1, 0)


def assert_rank_within(value, values, quantile, tolerance):
    sorted_values = np.sort(values)
    max_index = len(values) - 1
    low = np.floor((quantile - tolerance) * max_index)
    high = min(max_index, np.ceil((quantile + tolerance) * max_index))
    assert sorted_values[int(low)] <= value <= sorted_values[int(high)]


def test_approximate_quartiles(spark, data_dir, cars):
    quartiles_df = charts.approx_brand_price_quartiles(spark, data_dir)
    rows = {row.brand: row for row in quartiles_df.collect()}
    for brand, prices in cars.groupby("brand").price:
        row = rows.pop(brand)
        assert (row.cars, row.min_price, row.max_price) == (
            len(prices),
            prices.min(),
            prices.max(),
        )
        for name, quantile in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
            assert_rank_within(row[name], prices, quantile, 0.01)
    assert not rows


def test_approximate_caps(spark, data_dir, cars):
    rows = charts.approx_percentile_caps(spark, data_dir).collect()
    assert [(row.measure, row.p) for row in rows] == [
        ("price", 0.95),
        ("dereg_value", 0.99),
    ]
    for row in rows:
        assert_rank_within(row.cap, cars[row.measure], row.p, 0.001)
        assert (row.cars, row.kept_cars) == (
            len(cars),
            (cars[row.measure] <= row.cap).sum(),
        )


def test_approximate_distinct_counts(spark, data_dir):
    exact_counts = run_duckdb(
        data_dir,
        f"""SELECT coalesce(maker, 'All') AS brand, count(*) AS row_count,
            count(DISTINCT used_car_id) AS listings,
            count(DISTINCT {normalise_sql("car_model")}) AS names
        FROM (SELECT *, coalesce(brand, 'Unknown') AS maker FROM used_car)
        GROUP BY ROLLUP (maker)""",
    ).to_pylist()
    approx_counts = {
        row.brand: row
        for row in quality.approx_distinct_counts(spark, data_dir).collect()
    }
    assert (
        len(approx_counts) == len(exact_counts) and approx_counts["All"].scope == "all"
    )
    for row in exact_counts:
        assert approx_counts[row["brand"]].row_count == row["row_count"]
        for name in ("listings", "names"):
            assert approx_counts[row["brand"]][name] == pytest.approx(
                row[name], rel=0.05, abs=2
            )


def test_scatter_sample_is_uniform(spark, data_dir, cars):
    population = cars[cars.brand.isin(SELECTED_BRANDS)]
    sample = charts.price_scatter_sample(spark, data_dir).toPandas()
    assert len(sample) == min(1000, len(population))
    assert set(zip(sample.id, sample.price)) <= set(
        zip(population.id, population.price)
    )
    for name in ("id", "price"):
        for threshold in population[name].quantile(np.linspace(0, 1, 21)):
            expected_fraction = (population[name] < threshold).mean()
            assert (sample[name] < threshold).mean() == pytest.approx(
                expected_fraction, abs=0.07
            )
    all_brands_sample = charts.price_scatter_sample(
        spark, data_dir, brands=["All"]
    ).toPandas()
    assert all_brands_sample.brand.nunique() > len(SELECTED_BRANDS)


def test_row_count_hint_does_not_change_sample(spark):
    df = spark.range(50_000)
    assert_same_rows(
        sampling.sample(df, 300, ["id"], out_of=50_000),
        sampling.sample(df, 300, ["id"]),
    )


def test_coerce_for_charts_casts_numeric_strings_and_fills_null_categories(spark):
    rows = [("12.5", None), ("NaN", "A"), ("N.A.", "B")]
    coerced_df = cleaning.coerce_for_charts(
        create_local_dataframe(spark, rows, "price string, brand string")
    )
    assert coerced_df.collect() == [(12.5, "Unknown"), (None, "A"), (None, "B")]


def test_dashboard_refresh_overwrites_feeds_and_matches_standalone_queries(
    spark, small_dir
):
    warehouse = create_warehouse(spark, small_dir)
    build_cleaned_table(warehouse, read_encoder(spark, small_dir))
    warehouse.versions("feeds", "color_shares").replace(spark.range(99))
    report = refresh_dashboard(warehouse).collect()
    assert [row.feed for row in report] == list(feeds())
    assert {row.cars for row in report} == {len(read_expected_cars(small_dir))}
    for row in report:
        actual = warehouse.versions("feeds", row.feed).read().toArrow()
        sql = getattr(charts_sql, row.feed.upper(), None)
        expected = (
            run_duckdb(small_dir, sql)
            if sql
            else getattr(charts, row.feed)(spark, small_dir)
        )
        assert len(actual) == row.feed_rows
        assert_same_rows(actual, expected)
