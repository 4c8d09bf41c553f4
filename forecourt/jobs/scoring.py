"""Batch scoring of price requests and newly landed listings with the published model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from forecourt.jobs.loads import new_landed_listings
from forecourt.jobs.training import get_or_train_model
from forecourt.models import metrics
from forecourt.models.price_model import RequestScorer
from forecourt.operators import cleaning, price_requests
from forecourt.operators.cleaning import AS_OF_YEAR
from forecourt.operators.embeddings import Encoder
from forecourt.session import spill
from forecourt.sources import files
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import Part
from forecourt.sources.warehouse import Warehouse


def load_scorer(warehouse: Warehouse, encoder: Encoder) -> RequestScorer:
    """Load a scorer for the latest published model, training one first if none exists."""
    return RequestScorer.load(
        warehouse, get_or_train_model(warehouse, encoder), encoder
    )


def validate_requests(
    inputs: Inputs, warehouse: Warehouse, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Deduplicate and validate requests, and overwrite the quarantine table with invalid ones."""
    requests = inputs.read("price_requests").distinct()
    validated_df = spill(
        price_requests.validate(requests, inputs.read("form_options"), as_of_year)
    )
    warehouse.versions("quarantine", "price_requests").replace(
        validated_df.where(~col("valid"))
    )
    return validated_df


def score_requests(inputs: Inputs, warehouse: Warehouse, encoder: Encoder) -> Part:
    """Overwrite the scored requests table; invalid requests are included without a price."""
    scorer = load_scorer(warehouse, encoder)
    validated_df = validate_requests(inputs, warehouse, scorer.features.as_of_year)
    return warehouse.versions("scored_requests").replace(scorer.score(validated_df))


def value_new_listings(inputs: Inputs, warehouse: Warehouse, encoder: Encoder) -> Part:
    """Publish predicted prices and error metrics for landed listings that are not stored yet.

    These listings were not in the training data, so the metrics reflect current market accuracy.
    """
    scorer = load_scorer(warehouse, encoder)
    listings = new_landed_listings(inputs, warehouse.table("used_car").read())
    cars = cleaning.cars(listings, scorer.features.as_of_year)
    features = scorer.features.of_cars(cars, keep=["id", "scraped_datetime", "price"])
    residual = col("price") - col("predicted_price")
    predictions = spill(
        scorer.model.predict(features).withColumn("price_gap", residual)
    )
    metrics_row = metrics.compute_metrics(predictions).first()
    scores = {name: metrics_row[name] for name in ("mae", "rmse", "r2_score")}
    part = warehouse.versions("valued_listings").begin()
    files.write_json(warehouse.spark, part.path("metrics.json"), scores)
    return part.publish_rows(predictions, metrics=scores)
