"""Queries that train, evaluate and apply the published price model."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from forecourt.jobs import scoring, training
from forecourt.models.features import to_readable_features
from forecourt.models.price_model import PriceModel, FittedFeatureTransformer
from forecourt.models.regressors import PRICE_MODEL, Regressor
from forecourt.operators import drift, price_requests
from forecourt.operators.cleaning import AS_OF_YEAR, Selection
from forecourt.plans.common import (
    get_model_warehouse,
    create_warehouse,
    read_cars,
    read_encoder,
)
from forecourt.schemas import MEASURES
from forecourt.session import create_local_dataframe
from forecourt.sources.inputs import Inputs
from forecourt.sources.warehouse import Warehouse

PREDICTION_COLUMNS = ("id", "scraped_datetime", "price", "predicted_price")


def _read_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    validated_df = price_requests.validate(
        inputs.read("price_requests"), inputs.read("form_options")
    )
    return validated_df.where("valid").drop("valid", "failed_fields").distinct()


def price_model_train(
    spark: SparkSession, data_dir: str, regressor: Regressor = PRICE_MODEL
) -> DataFrame:
    """Train, publish and reload the price model, then return its prediction for every car."""
    warehouse = get_model_warehouse(spark, data_dir)
    feature_table = training.refresh_features(warehouse, read_encoder(spark, data_dir))
    model = PriceModel.load(training.train_price_model(warehouse, regressor))
    return model.predict(feature_table.read()).select(*PREDICTION_COLUMNS)


def price_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the published model on 1,000 cars, training one first if none exists."""
    warehouse = get_model_warehouse(spark, data_dir)
    training.get_or_train_model(warehouse, read_encoder(spark, data_dir))
    evaluation = training.evaluate_price_model(warehouse)
    metric_columns = {
        name: lit(evaluation.facts[name]).cast("double")
        for name in ("rmse", "r2_score")
    }
    return evaluation.read().select(*PREDICTION_COLUMNS).withColumns(metric_columns)


def price_model_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the published model's features by error reduction, grouping one-hot columns by feature."""
    warehouse = get_model_warehouse(spark, data_dir)
    encoder = read_encoder(spark, data_dir)
    model = PriceModel.load(training.get_or_train_model(warehouse, encoder))
    importances = model.importances()
    widths = model.order.widths
    ranked = sorted(importances, key=lambda name: (-importances[name], name))
    rows = [
        (name, widths[name], importances[name], rank)
        for rank, name in enumerate(ranked, start=1)
    ]
    return create_local_dataframe(
        spark, rows, "feature string, inputs bigint, importance double, place int"
    )


def new_listing_valuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return newly landed listings with predicted prices, residuals and overall error metrics."""
    valuation = scoring.value_new_listings(
        Inputs(spark, data_dir),
        get_model_warehouse(spark, data_dir),
        read_encoder(spark, data_dir),
    )
    metrics = valuation.facts["metrics"]
    return valuation.read().withColumns(
        {name: lit(metrics[name]).cast("double") for name in metrics}
    )


def current_market_retrain(
    spark: SparkSession, data_dir: str, regressor: Regressor = PRICE_MODEL
) -> DataFrame:
    """Retrain on and score each listing's latest row, keeping electric cars and merging brand aliases."""
    warehouse = create_warehouse(spark, data_dir)
    encoder = read_encoder(spark, data_dir)
    selection = Selection(latest_rows=True, electric_cars=True, merged_brands=True)
    training.retrain(warehouse, encoder, regressor=regressor, selection=selection)
    model = PriceModel.load(warehouse.versions(training.MODEL).latest())
    predictions_df = model.predict(warehouse.versions(training.FEATURES).read())
    cars_df = warehouse.versions(training.CLEANED).read()
    output_columns = [
        "id",
        "scraped_datetime",
        "brand",
        "fuel_type",
        "engine_capacity_cc",
        "price",
    ]
    return cars_df.select(*output_columns).join(
        predictions_df.select("id", "predicted_price"), "id"
    )


def retrain_run(
    spark: SparkSession, data_dir: str, regressor: Regressor = PRICE_MODEL
) -> DataFrame:
    """Clean, build features, train and evaluate from scratch; return a one-row run summary."""
    warehouse = create_warehouse(spark, data_dir)
    encoder = read_encoder(spark, data_dir)
    summary = training.retrain(warehouse, encoder, regressor=regressor)
    return create_local_dataframe(
        spark,
        [astuple(summary)],
        "source_rows bigint, cleaned_rows bigint, feature_rows bigint, feature_count bigint,"
        " evaluated_rows bigint, rmse double, r2_score double",
    )


def load_then_retrain(
    spark: SparkSession, data_dir: str, regressor: Regressor = PRICE_MODEL
) -> DataFrame:
    """Load the week's listings and retrain on the updated warehouse; return a one-row run summary."""
    inputs = Inputs(spark, data_dir)
    encoder = read_encoder(spark, data_dir)
    warehouse = create_warehouse(spark, data_dir)
    summary = training.run_weekly_cycle(inputs, warehouse, encoder, regressor=regressor)
    return create_local_dataframe(
        spark,
        [astuple(summary)],
        "rows_before bigint, appended_rows bigint, rows_after bigint, cutoff_before date,"
        " cutoff_after date, cleaned_rows bigint, rmse double, r2_score double",
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and failed fields for each price request."""
    inputs = Inputs(spark, data_dir)
    validated_df = scoring.validate_requests(inputs, Warehouse.working_copy(inputs))
    return validated_df.select("request_id", "valid", "failed_fields")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for valid requests using the scaling, PCA and category levels saved in training."""
    warehouse = create_warehouse(spark, data_dir)
    encoder = read_encoder(spark, data_dir)
    feature_table = training.refresh_features(warehouse, encoder)
    transformer = FittedFeatureTransformer.load(warehouse, feature_table, encoder)
    features_df = to_readable_features(
        transformer.of_requests(_read_valid_requests(spark, data_dir))
    ).drop("requested_at")
    # Day counts that overflow bigint become null; the principal components use the original value.
    return features_df.withColumn("coe_left", col("coe_left").try_cast("bigint"))


def request_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's population stability index between training data and valid requests."""
    requests_df = price_requests.to_listing_features(
        _read_valid_requests(spark, data_dir), AS_OF_YEAR
    )
    return drift.compute_psi(read_cars(spark, data_dir), requests_df, MEASURES)


def price_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every valid request with the published model, training one first if none exists."""
    scored_requests = scoring.score_requests(
        Inputs(spark, data_dir),
        get_model_warehouse(spark, data_dir),
        read_encoder(spark, data_dir),
    )
    return scored_requests.read().select("request_id", "valid", "predicted_price")
