"""Input readers and warehouse helpers shared by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import cleaning
from forecourt.operators.embeddings import WordVectors
from forecourt.session import get_scratch_folder
from forecourt.sources.inputs import Inputs
from forecourt.sources.warehouse import Warehouse


def read_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full scrape history."""
    return Inputs(spark, data_dir).read("used_car")


def read_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct, complete, active listings."""
    return cleaning.cars(read_listings(spark, data_dir))


def read_encoder(spark: SparkSession, data_dir: str) -> WordVectors:
    """Load the model name encoder from pretrained word vectors."""
    return WordVectors(Inputs(spark, data_dir).read("word_vectors"))


def create_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse containing the scrape history and no derived tables."""
    return Warehouse.working_copy(Inputs(spark, data_dir), "used_car")


def get_model_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Return the warehouse that stores this Spark application's price model for ``data_dir``.

    Training publishes to it; evaluation and scoring read from it. Its path includes a fingerprint
    of the listings and word vectors, so changing either gives a new warehouse with no model.
    """
    inputs = Inputs(spark, data_dir)
    app_id = spark.sparkContext.applicationId
    fingerprint = inputs.fingerprint("used_car", "word_vectors")
    warehouse = Warehouse(
        spark, f"{get_scratch_folder(spark)}/models-{app_id}-{fingerprint}"
    )
    listings = warehouse.table("used_car")
    if not listings.batches.exists():
        listings.adopt(inputs.path("used_car"))
    return warehouse
