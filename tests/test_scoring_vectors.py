"""Tests that fitted tree models receive dense vectors unless the features are high-dimensional."""

from types import SimpleNamespace

import pytest
from pyspark.ml.linalg import DenseVector, SparseVector
from forecourt.models.features import FeatureOrder
from forecourt.models.price_model import PriceModel

PASSTHROUGH_MODEL = SimpleNamespace(
    transform=lambda df: df.withColumn("given", df["features"])
)


@pytest.fixture(scope="module")
def cars(spark):
    split_exprs = ["id = 2 AS holdout", "int(nullif(id, 2)) AS fold"]
    return spark.range(3).selectExpr(
        "id", *split_exprs, "id / 3 AS age", "int(id) AS brand_index"
    )


def assert_feature_vectors(scored_df, ids, vector_type=DenseVector, brands=40):
    rows = scored_df.where("given IS NOT NULL").orderBy("id").collect()
    assert [(row.id, type(row.given)) for row in rows] == [
        (car_id, vector_type) for car_id in ids
    ]
    for row in rows:
        assert row.given.toArray().tolist() == [
            row.id / 3,
            *(n == row.id for n in range(brands)),
        ]


@pytest.mark.parametrize(("brands", "kind"), [(40, DenseVector), (3000, SparseVector)])
def test_price_model_scores_dense_vectors_unless_high_dimensional(cars, brands, kind):
    model = PriceModel(PASSTHROUGH_MODEL, FeatureOrder(["age"], {"brand": brands}))
    assert_feature_vectors(model.predict(cars), [0, 1, 2], kind, brands)
