"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Toxicity filtering runs first, so a clean document is not dropped as a duplicate of a toxic one.
Secrets are masked after deduplication, when there are fewer texts, and before tokenization.
The last stage builds the packing manifest, and ``write_sequences`` populates it with token ids.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, count, lit

from forecourt.llm.credentials import redact_secrets
from forecourt.llm.queries import (
    build_packing_manifest,
    train_toxicity_model,
    build_training_sequences,
)
from forecourt.llm.simhash import drop_near_duplicates
from forecourt.llm.tables import read_table, ensure_min_partitions
from forecourt.session import build_session, new_scratch_path, scratch_space
from forecourt.sources.inputs import Inputs
from forecourt.sources.tables import VersionedDataset


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the rows that pass the toxicity classifier; null text is treated as empty."""
    docs = ensure_min_partitions(docs)
    return train_toxicity_model(spark, docs, sf_dir).keep_clean(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id per SimHash group; texts without words share one group."""
    return drop_near_duplicates(ensure_min_partitions(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask secrets and recompute ``n_chars`` for the affected rows; no rows are dropped."""
    return redact_secrets(ensure_min_partitions(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row's tokens to sequences; null or empty text yields only the end token."""
    return build_packing_manifest(ensure_min_partitions(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def _input_fingerprint(spark: SparkSession, sf_dir: str) -> str:
    return Inputs(spark, sf_dir).fingerprint("documents", "labels")


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on ``documents``, each reading the previous stage's Parquet output.

    Stage tables are written to ``output_dir``, or to a new shared directory by default. A rerun
    with the same input files and ``output_dir`` resumes after the last completed stage.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    run_name = _input_fingerprint(spark, sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        table = VersionedDataset(spark, f"{base_dir}/{name}")
        existing = table.find(run_name)
        docs = (
            existing or table.begin(run_name).publish_rows(stage(spark, docs, sf_dir))
        ).read()
    return docs


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run any remaining stages, then publish and return ``sequences``, the padded token ids."""
    manifest = run(spark, sf_dir, output_dir)
    run_name = _input_fingerprint(spark, sf_dir)
    table = VersionedDataset(spark, f"{output_dir}/sequences")
    if existing := table.find(run_name):
        return existing.read()
    masked_df = VersionedDataset(spark, f"{output_dir}/secrets").find(run_name).read()
    return (
        table.begin(run_name)
        .publish_rows(
            build_training_sequences(ensure_min_partitions(masked_df), manifest)
        )
        .read()
    )


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mask and pack a corpus."
    )
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument(
        "output", help="folder for the sequences and the table of each stage"
    )
    args = parser.parse_args()
    spark = build_session()
    with scratch_space(spark):
        sequences = write_sequences(spark, args.data, args.output)
        token_count = aggregate("lengths", lit(0).cast("long"), lambda acc, x: acc + x)
        sequences.agg(
            count("*").alias("sequences"), F.sum(token_count).alias("tokens")
        ).show()


if __name__ == "__main__":
    main()
