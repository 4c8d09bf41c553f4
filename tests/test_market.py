"""Tests for market reports and drift detection on synthetic data."""

import random
from datetime import date, datetime, timedelta

import pytest

from forecourt.operators import drift
from forecourt.plans import market, market_sql, quality
from tests.support import assert_same_rows, run_duckdb, make_listing, write_tables

START = datetime(2025, 3, 1)


def test_price_changes_are_detected_within_and_across_minutes(spark, tmp_path):
    rng = random.Random(5)
    scrapes = [
        make_listing(
            rng.choice([1, 1, 1, 2, 3]),
            scraped_datetime=START + timedelta(seconds=rng.randrange(1500) / 2),
            price=rng.choice([None, 0, 10, 10, 20, 30]),
        )
        for _ in range(600)
    ]
    folder = write_tables(
        tmp_path, used_car=[*scrapes, make_listing(1, scraped_datetime=None)]
    )
    expected = run_duckdb(folder, market_sql.LISTING_PRICE_CHANGES)
    assert len(expected) > 100
    assert_same_rows(market.listing_price_changes(spark, folder), expected)


def test_time_to_sale_uses_first_inactive_scrape(spark, tmp_path):
    def make_scrape(key, days, **overrides):
        return make_listing(
            key, scraped_datetime=START + timedelta(days=days), **overrides
        )

    scrapes = [
        make_scrape(1, 2, brand="Other"),
        make_scrape(1, 10, active=False, brand="torvane "),
        make_scrape(1, 30, active=False, brand=None),
        make_scrape(2, 20, active=False),
        make_scrape(3, -5, active=False),
        make_scrape(4, 1, active=None),
    ]
    report_df = market.brand_time_to_sale(
        spark, write_tables(tmp_path, used_car=scrapes)
    )
    assert report_df.collect() == [("torvane", 4, 3, 0.75, 12.5, 15, 17.5)]


def test_supply_counts_listings_with_null_price_timestamp_or_date(spark, tmp_path):
    scrapes = [
        make_listing(1, price=0, scraped_datetime=START),
        make_listing(1, price=10, scraped_datetime=START + timedelta(days=1)),
        make_listing(1, price=99, scraped_datetime=None),
        make_listing(2, price=30, scraped_datetime=None),
        make_listing(3, price=None),
        make_listing(4, price=None, posted_datetime=date(2025, 3, 3)),
        make_listing(5, price=7, posted_datetime=None),
    ]
    supply_df = market.weekly_listing_supply(
        spark, write_tables(tmp_path, used_car=scrapes)
    )
    assert supply_df.orderBy("week").collect() == [
        (None, 1, 7, 7, 7, 7),
        (date(2025, 2, 24), 3, 20, 15, 20, 25),
        (date(2025, 3, 3), 1, None, None, None, None),
    ]


def test_implausible_listings_flag_rows_used_in_training(spark, tmp_path):
    scrapes = [
        make_listing(1),
        make_listing(2, mileage=0),
        make_listing(3, no_of_owners=0, active=False),
        make_listing(4, price=100, color=None),
    ]
    implausible_df = quality.implausible_listings(
        spark, write_tables(tmp_path, used_car=scrapes)
    )
    assert sorted(implausible_df.drop("scraped_datetime").collect()) == [
        (2, "no_mileage", True),
        (3, "no_owner", False),
        (4, "price_below_refund", False),
    ]


def test_premium_trend_uses_latest_revision_and_skips_missing_months(spark, tmp_path):
    def make_result(key, month, premium, loaded_at=START, vehicle_class="A"):
        bidding = {
            "coe_id": key,
            "month": date(2025, month, 1),
            "vehicle_class": vehicle_class,
        }
        return bidding | {
            "quota": 10,
            "bids_received": 15,
            "premium": premium,
            "timestamp": loaded_at,
        }

    results = [
        make_result(1, 1, 999),
        make_result(1, 1, 100, loaded_at=START + timedelta(days=1)),
        make_result(2, 2, 140),
        make_result(3, 2, 160, vehicle_class=" A"),
        make_result(4, 4, 300),
    ]
    trend_df = market.coe_premium_trend(
        spark, write_tables(tmp_path, coe_price=results)
    )
    metrics = [row[2:] for row in sorted(trend_df.collect())]
    assert metrics == [(1, 100, 1.5, None), (2, 150, 1.5, 0.5), (1, 300, 1.5, None)]


def test_brand_aliases_flag_spellings_treated_as_distinct_in_training(spark, tmp_path):
    brands = ["MARVEX OLT", "MARVEX OLT", "Marvex-Olt", "marvex olt ", "KVR"]
    rows = [make_listing(key, brand=brand) for key, brand in enumerate(brands)]
    aliases_df = quality.brand_aliases(spark, write_tables(tmp_path, used_car=rows))
    assert sorted(aliases_df.collect()) == [
        ("KVR", 1, "KVR", False),
        ("MARVEX OLT", 2, "MARVEX OLT", False),
        ("Marvex-Olt", 1, "MARVEX OLT", True),
        ("marvex olt ", 1, "MARVEX OLT", False),
    ]


def test_psi_flags_only_drifted_measures(spark):
    cars_df = spark.range(1000).selectExpr("id AS same", "id AS moved", "7 AS constant")
    requests_df = cars_df.withColumn("moved", cars_df.moved + 400)
    report = {
        row.measure: row
        for row in drift.compute_psi(cars_df, requests_df, cars_df.columns).collect()
    }
    assert [name for name, row in report.items() if row.shifted] == ["moved"]
    assert (
        report["same"].stability_index
        == report["constant"].stability_index
        == pytest.approx(0)
    )
