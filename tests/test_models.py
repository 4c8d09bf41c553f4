"""Training, resume, scoring and tuning tests. Small ensembles replace the published settings."""

import os
from dataclasses import replace
from datetime import datetime

import numpy as np
import pytest

from forecourt.jobs import scoring, training
from forecourt.models import metrics
from forecourt.operators import price_requests
from forecourt.plans.common import create_warehouse, read_encoder
from forecourt.schemas import PRICE_REQUESTS
from forecourt.session import create_local_dataframe
from tests.support import read_expected_cars, make_listing, write_tables


def relative_absolute_error(pdf):
    pdf = pdf.dropna(subset="predicted_price")
    mae = (pdf.price - pdf.predicted_price).abs().mean()
    return mae / (pdf.price - pdf.price.mean()).abs().mean()


@pytest.fixture(scope="module")
def encoder(spark, small_dir):
    return read_encoder(spark, small_dir)


def test_metrics_by_vehicle_type(spark):
    rows = [("A", 1.0, 2.0), ("A", 3.0, 7.0), ("B", 5.0, 4.0), ("B", 9.0, None)]
    df = create_local_dataframe(
        spark, rows, "vehicle_type string, price double, predicted_price double"
    )
    assert sorted(metrics.compute_metrics_by_vehicle_type(df).collect()) == [
        ("all", "All", 3, 2, 6, pytest.approx(6**0.5), pytest.approx(1 - 18 / 8)),
        ("type", "A", 2, 2.5, 8.5, pytest.approx(8.5**0.5), pytest.approx(1 - 17 / 2)),
        ("type", "B", 1, 1, 1, 1, None),
    ]


def test_retraining_without_active_listings_publishes_nothing(spark, tmp_path, encoder):
    warehouse = create_warehouse(
        spark, write_tables(tmp_path, used_car=[make_listing(1, active=False)])
    )
    with pytest.raises(ValueError, match="no complete, active listings"):
        training.retrain(warehouse, encoder)
    assert not warehouse.versions(training.CLEANED).exists()


def test_empty_request_fails_validation_for_every_required_field(spark):
    request_df = create_local_dataframe(
        spark, [(1, datetime(2025, 6, 20), *[None] * 21)], PRICE_REQUESTS
    )
    options_df = create_local_dataframe(spark, [], "field_name string, choice string")
    failed_fields = (
        price_requests.validate(request_df, options_df).first().failed_fields.split(",")
    )
    assert failed_fields == [
        name for name in PRICE_REQUESTS.names[2:] if name != "posted_datetime"
    ]


def assert_out_of_fold_accuracy(predictions_df, folder):
    pdf = predictions_df.toPandas()
    assert len(pdf) == len(read_expected_cars(folder))
    assert (pdf.fold.isna() == pdf.predicted_price.isna()).all()
    assert pdf.groupby("id").fold.nunique(dropna=False).max() == 1
    assert relative_absolute_error(pdf) < 0.5
