"""A trained price model and the fitted feature transformations needed for scoring."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from forecourt.models.features import (
    FITTED,
    FeatureOrder,
    FeatureSpace,
    densify_features,
)
from forecourt.models.regressors import Fitted, importances, load_fitted
from forecourt.operators import names, price_requests
from forecourt.operators.embeddings import Encoder, with_name_embedding
from forecourt.sources.tables import Part
from forecourt.sources.warehouse import Warehouse

REQUEST_COLUMNS = (
    "request_id",
    "requested_at",
    "coe_left",
    "car_age",
    "days_on_market",
)


@dataclass(frozen=True)
class FittedFeatureTransformer:
    """Applies the training-time feature transformations to new cars without refitting."""

    space: FeatureSpace
    encoder: Encoder
    as_of_year: int
    brands: DataFrame | None

    @classmethod
    def load(
        cls, warehouse: Warehouse, part: Part, encoder: Encoder
    ) -> FittedFeatureTransformer:
        """Load the fitted transformations used by a published feature table or model."""
        metadata = part.facts
        if metadata["encoder"] != encoder.version:
            raise ValueError(
                f"{part.name} was built with encoder {metadata['encoder']}, not {encoder.version}"
            )
        brand_versions = warehouse.versions(FITTED, "brands")
        brands = (
            brand_versions.named(metadata["brands"]).read()
            if metadata["brands"]
            else None
        )
        feature_space = FeatureSpace.load(warehouse, metadata["space"])
        return cls(feature_space, encoder, metadata["as_of_year"], brands)

    def of_cars(self, cars: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute model features for cars, passing through the columns in ``keep``."""
        if self.brands is not None:
            cars = names.canonicalise_brands(cars, self.brands)
        return self.space.apply(with_name_embedding(cars, self.encoder), keep)

    def of_requests(self, valid_requests: DataFrame) -> DataFrame:
        """Compute model features for valid requests, passing through ``REQUEST_COLUMNS``."""
        cars = price_requests.to_listing_features(valid_requests, self.as_of_year)
        return self.of_cars(cars, REQUEST_COLUMNS)


@dataclass(frozen=True)
class PriceModel:
    """A published model and its feature vector layout."""

    trees: Fitted
    order: FeatureOrder

    @classmethod
    def load(cls, part: Part) -> PriceModel:
        """Load a published model."""
        feature_order = FeatureOrder(**part.facts["features"])
        return cls(load_fitted(part.spark, part.path("model")), feature_order)

    def predict(self, features: DataFrame) -> DataFrame:
        """Score each row, replacing the feature columns with ``predicted_price``."""
        return self.trees.transform(
            densify_features(self.order.assemble(features))
        ).drop("features")

    def importances(self) -> dict[str, float]:
        """Return each column's or category's share of the total squared error reduction."""
        scores = importances(self.trees)
        widths = self.order.widths
        slot_ranges = pairwise(accumulate(widths.values(), initial=0))
        return {
            name: float(scores[slice(*span)].sum())
            for name, span in zip(widths, slot_ranges)
        }


@dataclass(frozen=True)
class RequestScorer:
    """Scores price requests with a published model that is loaded only once."""

    features: FittedFeatureTransformer
    model: PriceModel

    @classmethod
    def load(cls, warehouse: Warehouse, part: Part, encoder: Encoder) -> RequestScorer:
        """Load a published model and its fitted feature transformations."""
        return cls(
            FittedFeatureTransformer.load(warehouse, part, encoder),
            PriceModel.load(part),
        )

    def score(self, validated: DataFrame) -> DataFrame:
        """Return every request with its ``predicted_price``, which is null for invalid requests."""
        predictions = self.model.predict(
            self.features.of_requests(validated.where("valid"))
        )
        invalid = validated.where(~col("valid")).select(
            "request_id", "requested_at", "valid"
        )
        return predictions.select(
            "request_id", "requested_at", lit(True).alias("valid"), "predicted_price"
        ).unionByName(invalid, allowMissingColumns=True)
