"""Retraining pipeline: cleaned table -> feature table -> model -> metrics.

Each stage publishes one part whose metadata records its ``source``. The feature table and the model
also record the fitted parameters they were built with, so these cannot be mixed up between runs.
``retrain`` skips any stage whose latest part was already built from the current source.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame

from forecourt.jobs.loads import load_weekly_listings
from forecourt.models import metrics, regressors
from forecourt.models.features import FITTED, FeatureOrder, FeatureSpace
from forecourt.models.price_model import PriceModel
from forecourt.models.regressors import PRICE_MODEL, Regressor
from forecourt.operators import cleaning, names, sampling
from forecourt.operators.cleaning import AS_OF_YEAR, Selection
from forecourt.operators.embeddings import (
    Encoder,
    WordVectors,
    fit_word_vectors,
    with_name_embedding,
)
from forecourt.operators.incremental import get_posting_cutoff
from forecourt.session import checkpoint, spill
from forecourt.sources import files
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import Part
from forecourt.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

CLEANED = "cleaned"
FEATURES = "features"
MODEL = "model"
METRICS = "metrics"
LEARNED_ENCODER = "learned_encoder"

# Derived tables keep these columns alongside ``id`` to distinguish scrapes of the same listing.
SCRAPE_COLUMNS = ("scraped_datetime", "digest")

EVALUATION_ROWS = 1000

# Cleaning metadata propagated through each stage, since scoring must apply the same cleaning.
CLEANING_METADATA_KEYS = ("encoder", "as_of_year", "brands")


@dataclass(frozen=True)
class RetrainingResult:
    """Counts and evaluation metrics from a retraining run."""

    source_rows: int
    cleaned_rows: int
    feature_rows: int
    feature_count: int
    evaluated_rows: int
    rmse: float
    r2_score: float | None


@dataclass(frozen=True)
class WeeklyCycleResult:
    """Statistics for a weekly load and metrics for the retrained model."""

    rows_before: int
    appended_rows: int
    rows_after: int
    cutoff_before: date
    cutoff_after: date
    cleaned_rows: int
    rmse: float
    r2_score: float | None


def cleaned_rows(
    listings: DataFrame, encoder: Encoder, as_of_year: int = AS_OF_YEAR
) -> DataFrame:
    """Clean the listings, replace dates with age and days on market, and embed the car name."""
    cars = cleaning.cars(listings, as_of_year).drop(
        "registration_date", "manufactured_year", "posted_datetime", "updated_datetime"
    )
    return with_name_embedding(cars, encoder)


def cleaning_fingerprint(
    warehouse: Warehouse,
    encoder: Encoder,
    as_of_year: int,
    selection: Selection = Selection(),
) -> str:
    """Return a fingerprint of the current inputs and settings for the cleaned table."""
    return f"{warehouse.table('used_car').fingerprint()}/{encoder.version}/{as_of_year}/{selection}"


def build_cleaned_table(
    warehouse: Warehouse,
    encoder: Encoder,
    as_of_year: int = AS_OF_YEAR,
    selection: Selection = Selection(),
) -> Part:
    """Rebuild the cleaned table."""
    source = cleaning_fingerprint(warehouse, encoder, as_of_year, selection)
    df = cleaned_rows(
        selection.rows(warehouse.table("used_car").read()), encoder, as_of_year
    )
    brands = None
    if selection.merged_brands:
        df = spill(df)
        spellings = warehouse.versions(FITTED, "brands").replace(
            names.get_canonical_spellings(df)
        )
        df = names.canonicalise_brands(df, spellings.read())
        brands = spellings.name
    return warehouse.versions(CLEANED).replace(
        df, source=source, encoder=encoder.version, as_of_year=as_of_year, brands=brands
    )


def build_feature_table(warehouse: Warehouse) -> Part:
    """Refit the feature space and rebuild the feature table from the latest cleaned table."""
    cleaned_part = warehouse.versions(CLEANED).latest()
    cars = cleaned_part.snapshot()
    feature_space = FeatureSpace.fit(warehouse, cars)
    return warehouse.versions(FEATURES).replace(
        feature_space.apply(cars, keep=["id", *SCRAPE_COLUMNS, "price"]),
        source=cleaned_part.name,
        space=feature_space.parts,
        features=asdict(feature_space.order(cars)),
        **{key: cleaned_part.facts[key] for key in CLEANING_METADATA_KEYS},
    )


def train_price_model(
    warehouse: Warehouse,
    regressor: Regressor = PRICE_MODEL,
    num_partitions: int | None = None,
) -> Part:
    """Train the price model on the full latest feature table, then save and publish it.

    ``num_partitions`` affects which rows each tree samples, so it is saved with the model.
    """
    feature_part = warehouse.versions(FEATURES).latest()
    caveats = regressors.report_caveats(regressor)
    num_partitions = num_partitions or regressors.training_partitions(
        feature_part.read().count()
    )
    order = FeatureOrder(**feature_part.facts["features"])
    model = regressor.fit(
        regressors.training_rows(feature_part.read(), order, num_partitions)
    )
    model_part = warehouse.versions(MODEL).begin()
    model.save(model_part.path("model"))
    return model_part.publish(
        source=feature_part.name,
        family=regressor.family,
        settings=asdict(regressor),
        partitions=num_partitions,
        caveats=caveats,
        **{
            key: feature_part.facts[key]
            for key in (*CLEANING_METADATA_KEYS, "space", "features")
        },
    )


def evaluate_price_model(
    warehouse: Warehouse, sample_size: int = EVALUATION_ROWS
) -> Part:
    """Evaluate the latest model on a sample of its training data and publish the metrics.

    This is a smoke test of the saved model. The hold-out test measures generalisation.
    """
    model_part = warehouse.versions(MODEL).latest()
    features = warehouse.versions(FEATURES).named(model_part.facts["source"]).read()
    sample = sampling.sample(
        features, sample_size, ["id", "digest"], out_of=features.count()
    )
    predictions = checkpoint(PriceModel.load(model_part).predict(sample))
    overall = metrics.compute_metrics(predictions).first()
    scores = {"rmse": overall.rmse, "r2_score": overall.r2_score}
    metrics_part = warehouse.versions(METRICS).begin()
    files.write_json(warehouse.spark, metrics_part.path("metrics.json"), scores)
    return metrics_part.publish_rows(predictions, source=model_part.name, **scores)


def _rebuild_if_stale(
    warehouse: Warehouse, stage: str, build: Callable[[], Part], **expected: object
) -> Part:
    """Return the stage's latest part if its metadata matches ``expected``; otherwise rebuild it."""
    versions = warehouse.versions(stage)
    if versions.exists() and expected.items() <= versions.latest().facts.items():
        log.info("%s is up to date", stage)
        return versions.latest()
    log.info("building %s", stage)
    return build()


def refresh_cleaned(
    warehouse: Warehouse,
    encoder: Encoder,
    as_of_year: int = AS_OF_YEAR,
    selection: Selection = Selection(),
) -> Part:
    """Rebuild the cleaned table if it is stale."""
    return _rebuild_if_stale(
        warehouse,
        CLEANED,
        lambda: build_cleaned_table(warehouse, encoder, as_of_year, selection),
        source=cleaning_fingerprint(warehouse, encoder, as_of_year, selection),
    )


def refresh_features(
    warehouse: Warehouse,
    encoder: Encoder,
    as_of_year: int = AS_OF_YEAR,
    selection: Selection = Selection(),
) -> Part:
    """Rebuild the cleaned and feature tables if stale, and return the feature table's part."""
    cleaned_part = refresh_cleaned(warehouse, encoder, as_of_year, selection)
    return _rebuild_if_stale(
        warehouse,
        FEATURES,
        lambda: build_feature_table(warehouse),
        source=cleaned_part.name,
    )


def refresh_model(
    warehouse: Warehouse,
    encoder: Encoder,
    as_of_year: int = AS_OF_YEAR,
    regressor: Regressor = PRICE_MODEL,
    selection: Selection = Selection(),
) -> Part:
    """Refresh the tables and the model. Raise before publishing if there is no training data."""
    listings = selection.rows(warehouse.table("used_car").read())
    if cleaning.complete_rows(listings).where("active").isEmpty():
        raise ValueError("there are no complete, active listings to train on")
    feature_part = refresh_features(warehouse, encoder, as_of_year, selection)
    return _rebuild_if_stale(
        warehouse,
        MODEL,
        lambda: train_price_model(warehouse, regressor),
        source=feature_part.name,
        settings=asdict(regressor),
    )


def get_or_train_model(
    warehouse: Warehouse, encoder: Encoder, as_of_year: int = AS_OF_YEAR
) -> Part:
    """Return the latest model, training one as of the given year if none exists."""
    models = warehouse.versions(MODEL)
    return (
        models.latest()
        if models.exists()
        else refresh_model(warehouse, encoder, as_of_year)
    )


def retrain(
    warehouse: Warehouse,
    encoder: Encoder,
    as_of_year: int = AS_OF_YEAR,
    regressor: Regressor = PRICE_MODEL,
    selection: Selection = Selection(),
) -> RetrainingResult:
    """Run all four stages in order, resuming from the first stale stage."""
    model_part = refresh_model(warehouse, encoder, as_of_year, regressor, selection)
    metrics_part = _rebuild_if_stale(
        warehouse,
        METRICS,
        lambda: evaluate_price_model(warehouse),
        source=model_part.name,
    )
    return RetrainingResult(
        source_rows=warehouse.table("used_car").read().count(),
        cleaned_rows=warehouse.versions(CLEANED).read().count(),
        feature_rows=warehouse.versions(FEATURES).read().count(),
        feature_count=sum(FeatureOrder(**model_part.facts["features"]).widths.values()),
        evaluated_rows=metrics_part.read().count(),
        **files.read_json(warehouse.spark, metrics_part.path("metrics.json")),
    )


def run_weekly_cycle(
    inputs: Inputs,
    warehouse: Warehouse,
    encoder: Encoder,
    as_of_year: int = AS_OF_YEAR,
    regressor: Regressor = PRICE_MODEL,
    run_id: str | None = None,
) -> WeeklyCycleResult:
    """Load the weekly listings, record the load status, and retrain only if the load succeeded."""
    run_log = warehouse.versions("runs", "weekly_cycle")
    try:
        batch = load_weekly_listings(inputs, warehouse, run_id)
    except Exception as error:
        run_log.begin("failed").publish(error=repr(error))
        raise
    appended_rows = batch.read().count()
    run_log.begin("loaded").publish(batch=batch.name, appended_rows=appended_rows)
    result = retrain(warehouse, encoder, as_of_year, regressor)
    return WeeklyCycleResult(
        rows_before=result.source_rows - appended_rows,
        appended_rows=appended_rows,
        rows_after=result.source_rows,
        cutoff_before=date.fromisoformat(batch.facts["cutoff"]),
        cutoff_after=get_posting_cutoff(warehouse.table("used_car").read()),
        cleaned_rows=result.cleaned_rows,
        rmse=result.rmse,
        r2_score=result.r2_score,
    )


def learn_name_encoder(warehouse: Warehouse, seed: int = sampling.SEED) -> WordVectors:
    """Fit word vectors on all car names, publish them, and return an encoder for the saved copy."""
    cars = cleaning.cars(warehouse.table("used_car").read())
    vectors = fit_word_vectors(names.count_model_names(cars), seed)
    return WordVectors(
        warehouse.versions(LEARNED_ENCODER).replace(vectors, seed=seed).read()
    )
