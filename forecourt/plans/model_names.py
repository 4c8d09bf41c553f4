"""Queries on model names: counts, embeddings, TF-IDF weights and clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forecourt.functions.text import normalise
from forecourt.jobs.training import learn_name_encoder
from forecourt.operators import names
from forecourt.operators.clustering import NameClustering
from forecourt.operators.components import PrincipalComponents
from forecourt.operators.embeddings import embedding_columns, widen
from forecourt.operators.sampling import SEED
from forecourt.plans.common import (
    create_warehouse,
    read_cars,
    read_encoder,
    read_listings,
)
from forecourt.session import checkpoint

NAME_CLUSTERS = 375
ELBOW_CLUSTER_COUNTS = tuple(range(100, 1000, 10))


def _read_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return names.count_model_names(read_cars(spark, data_dir)).select("name", "cars")


def model_name_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category code, car count and spelling count for each normalised model name."""
    counts_df = names.with_name_codes(
        names.count_model_names(read_cars(spark, data_dir))
    )
    return counts_df.select("name", "name_code", "cars", "spellings")


def model_name_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the embedding and in-vocabulary word count for each model name in the raw table."""
    raw_names_df = (
        read_listings(spark, data_dir).select("car_model").dropna().distinct()
    )
    normalised_names_df = raw_names_df.select(
        normalise("car_model").alias("name")
    ).distinct()
    return read_encoder(spark, data_dir).encode_names(normalised_names_df)


def model_name_encoder_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an encoder on the listings, save and reload it, and embed each model name."""
    encoder = learn_name_encoder(create_warehouse(spark, data_dir))
    return encoder.encode_names(_read_name_counts(spark, data_dir)).select(
        "name", "cars", "embedding"
    )


def model_name_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute TF-IDF weights for the unigrams and bigrams in each model name."""
    return names.compute_tfidf(_read_name_counts(spark, data_dir))


def model_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group model names into 375 clusters using k-means on their TF-IDF vectors."""
    return NameClustering(
        _read_name_counts(spark, data_dir), [NAME_CLUSTERS], SEED
    ).clusters()


def model_name_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-means inertia of the model names for 100 to 990 clusters."""
    return NameClustering(
        _read_name_counts(spark, data_dir), ELBOW_CLUSTER_COUNTS, SEED
    ).elbow()


def embedding_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project model name embeddings onto two dimensions using PCA weighted by car count."""
    encoder = read_encoder(spark, data_dir)
    embeddings_df = checkpoint(
        widen(encoder.encode_names(_read_name_counts(spark, data_dir)), encoder.size)
    )
    pca = PrincipalComponents.fit(
        embeddings_df, embedding_columns(encoder.size), standardise=False, weight="cars"
    )
    return pca.apply(embeddings_df, ["x", "y"]).select("name", "cars", "x", "y")
