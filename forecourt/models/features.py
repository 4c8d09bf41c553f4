"""Feature engineering for the price models, shared by training and scoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from forecourt.functions.columns import columns_starting_with
from forecourt.operators import one_hot
from forecourt.operators.components import PrincipalComponents
from forecourt.operators.one_hot import OneHot, index_column
from forecourt.schemas import CATEGORIES, MEASURES
from forecourt.session import run_concurrently
from forecourt.sources.tables import Part
from forecourt.sources.warehouse import Warehouse

COMPONENT_COLUMNS = tuple(f"pc{number}" for number in range(1, 8))

FITTED = "fitted"

# Wider vectors stay sparse for scoring: materialising their zeros costs more than sparse lookups.
MAX_DENSE_FEATURES = 2048


def fit_components(warehouse: Warehouse, cars: DataFrame) -> Part:
    """Fit scaling and PCA on the measures and publish the parameters as the part's ``facts``."""
    pca = PrincipalComponents.fit(cars, MEASURES)
    return warehouse.versions(FITTED, "components").begin().publish(**asdict(pca))


def fit_category_levels(warehouse: Warehouse, cars: DataFrame) -> Part:
    """Build the one-hot layout of the category levels and publish it as the part's rows."""
    return warehouse.versions(FITTED, "levels").replace(
        one_hot.build_layout(cars, CATEGORIES)
    )


@dataclass(frozen=True)
class FeatureOrder:
    """Feature vector layout: numeric columns, then the one-hot indicators of each category."""

    numeric: list[str]
    indicators: dict[str, int] = field(default_factory=dict)

    @property
    def widths(self) -> dict[str, int]:
        """The number of vector slots for each numeric column or category, in vector order."""
        return dict.fromkeys(self.numeric, 1) | self.indicators

    def assemble(self, df: DataFrame) -> DataFrame:
        """Replace the feature columns with a ``features`` vector, sparse when that saves space."""
        widths = {name: width for name, width in self.indicators.items() if width}
        index_cols = list(map(index_column, widths))
        vector_cols = [f"{name}_set" for name in widths]
        for index_col, width in zip(index_cols, widths.values()):
            # Nulls map to an extra index that the encoder drops, so no indicator is set. Supplying
            # the cardinality as metadata lets the encoder fit without scanning the data.
            metadata = {"ml_attr": {"type": "nominal", "num_vals": width + 1}}
            filled_index = coalesce(index_col, lit(width))
            df = df.withColumn(index_col, filled_index).withMetadata(
                index_col, metadata
            )
        if widths:
            df = (
                OneHotEncoder(inputCols=index_cols, outputCols=vector_cols)
                .fit(df)
                .transform(df)
            )
        assembler = VectorAssembler(
            inputCols=[*self.numeric, *vector_cols], outputCol="features"
        )
        drop_cols = [
            *self.numeric,
            *vector_cols,
            *map(index_column, self.indicators),
            "indicators",
        ]
        return assembler.transform(df).drop(*drop_cols)


@dataclass(frozen=True)
class FeatureSpace:
    """The feature transformations fitted on the cleaned table.

    ``parts`` identifies the published versions of the fitted parameters. Feature tables and models
    record these names, so they stay pinned to those versions after later refits.
    """

    components: PrincipalComponents
    one_hot: OneHot
    parts: Mapping[str, str]

    @classmethod
    def fit(cls, warehouse: Warehouse, cleaned: DataFrame) -> FeatureSpace:
        """Fit and publish the scaling, the principal components and the category levels."""
        components, levels = run_concurrently(
            warehouse.spark,
            lambda: fit_components(warehouse, cleaned),
            lambda: fit_category_levels(warehouse, cleaned),
        )
        return cls.load(
            warehouse, {"components": components.name, "levels": levels.name}
        )

    @classmethod
    def load(cls, warehouse: Warehouse, part_names: Mapping[str, str]) -> FeatureSpace:
        """Load the fitted parameters from the named published parts."""
        parts = {
            kind: warehouse.versions(FITTED, kind).named(name)
            for kind, name in part_names.items()
        }
        components = PrincipalComponents.from_dict(parts["components"].facts)
        return cls(components, OneHot(parts["levels"].read(), CATEGORIES), part_names)

    def order(self, cars: DataFrame) -> FeatureOrder:
        """Return the feature vector layout, including the embedding columns present in ``cars``."""
        numeric = [
            "no_of_owners",
            *COMPONENT_COLUMNS,
            *columns_starting_with(cars, "embedding_"),
        ]
        return FeatureOrder(numeric, self.one_hot.widths)

    def apply(self, cars: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Compute features for each row independently, passing through the columns in ``keep``."""
        projected = self.components.apply(cars, COMPONENT_COLUMNS)
        return self.one_hot.encode(
            projected.select(*keep, *self.order(cars).numeric, *CATEGORIES)
        )


def densify_features(df: DataFrame) -> DataFrame:
    """Convert ``features`` to dense vectors to avoid a sparse lookup at every tree split.

    Vectors of unknown width or wider than ``MAX_DENSE_FEATURES`` are left unchanged.
    """
    num_features = df.schema["features"].metadata.get("ml_attr", {}).get("num_attrs")
    if num_features is None or num_features > MAX_DENSE_FEATURES:
        return df
    return df.withColumn("features", array_to_vector(vector_to_array("features")))


def to_readable_features(features: DataFrame) -> DataFrame:
    """Drop the category index columns, so indicators are identified by name only."""
    return features.drop(*map(index_column, CATEGORIES))
