"""Train a linear toxicity classifier on posterior labels and use it to score texts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count

from forecourt.llm.batches import to_list_array, map_texts, null_to_empty
from forecourt.llm.toxicity.label_model import LabelModel, unpack_vote_bitmasks
from forecourt.llm.toxicity.lexicon import learn_lexicon
from forecourt.llm.toxicity.voters import (
    LabellingFunctionApplier,
    LabellingResult,
    LabellingFunction,
    build_labelling_functions,
)
from forecourt.operators.sampling import sample
from forecourt.session import create_local_dataframe, spill

THRESHOLD = 0.3
SAMPLE_ROWS = 20_000

L2_PENALTY = 0.5
NUM_ITERATIONS = 1500
# Prior for the intercept: the log-odds of a text with no votes or matching terms.
PRIOR_BIAS = -3.0


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _build_sparse_features(
    result: LabellingResult,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return COO rows, columns and values for the intercept, votes and log-scaled term counts."""
    num_texts, num_lfs = result.votes.shape
    rows, columns = np.nonzero(
        np.column_stack([np.ones(num_texts, bool), result.votes])
    )
    values = np.concatenate([np.ones(len(rows)), np.log1p(result.counts)])
    rows = np.concatenate([rows, result.rows])
    columns = np.concatenate([columns, 1 + num_lfs + result.terms])
    order = np.argsort(rows, kind="stable")
    return rows[order], columns[order], values[order]


def _fit_weights(groups: pa.Table, size: int) -> np.ndarray:
    """Fit ridge logistic regression on soft labels by preconditioned Nesterov gradient descent."""
    features = groups["features"].combine_chunks()
    rows = pc.list_parent_indices(features).to_numpy()
    columns, values = (field.to_numpy() for field in features.flatten().flatten())
    counts = groups["texts"].to_numpy()
    label_sums = groups["toxic"].to_numpy()

    def rmatvec(per_row: np.ndarray) -> np.ndarray:
        return np.bincount(columns, values * per_row[rows], size)

    def matvec(per_column: np.ndarray) -> np.ndarray:
        return np.bincount(rows, values * per_column[columns], len(counts))

    curvature = rmatvec(counts * matvec(np.ones(size))) / 4 + L2_PENALTY
    weights = lookahead = prior = np.append(PRIOR_BIAS, np.zeros(size - 1))
    for step in range(NUM_ITERATIONS):
        gradient = rmatvec(
            counts * _sigmoid(matvec(lookahead)) - label_sums
        ) + L2_PENALTY * (lookahead - prior)
        prev_weights = weights
        weights = lookahead - gradient / curvature
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier with its labelling functions, vocabulary, label model and weights."""

    panel: LabellingFunctionApplier
    label_model: LabelModel
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        applier, weights = self.panel, self.weights

        def score_batch(texts: pa.Array) -> pa.Array:
            rows, columns, values = _build_sparse_features(applier.read(texts))
            return pa.array(_sigmoid(np.bincount(rows, values * weights[columns])))

        return map_texts(text, "double", lambda: score_batch)

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose toxicity score is below ``threshold``, preserving all columns."""
        return docs.where(self.score() < threshold)

    def voter_report(self, spark: SparkSession) -> DataFrame:
        """Report each labelling function's estimated accuracy on clean and toxic texts.

        ``echoes`` is its parent in the dependency tree, and ``correlation`` is between the two.
        """
        model = self.label_model
        names = [lf.name for lf in self.panel.voters]
        accuracies = model.accuracies().tolist()
        correlations = model.correlations().tolist()
        rows = [
            (
                names[lf_index],
                *accuracies[lf_index],
                names[parent],
                correlations[lf_index][parent],
            )
            for lf_index, parent in enumerate(model.parents)
        ]
        schema = "voter string, on_clean double, on_toxic double, echoes string, correlation double"
        return create_local_dataframe(spark, rows, schema)


def _sample_training_ids(
    docs: DataFrame, labels: DataFrame, sample_rows: int
) -> DataFrame:
    """Sample up to ``sample_rows`` labelled ids, with ``label``, and up to as many from all ids."""
    valid_labels = labels.where(
        col("doc_id").isNotNull() & col("toxic").cast("int").isin(0, 1)
    )
    labelled_ids = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("double").alias("label")
    )
    all_ids = docs.select("doc_id").dropna().distinct()
    samples = [
        sample(ids, sample_rows, ["doc_id"], ids.count())
        for ids in (labelled_ids, all_ids)
    ]
    combined = samples[0].unionByName(samples[1], allowMissingColumns=True)
    return spill(combined.groupBy("doc_id").agg(F.max("label").alias("label")))


def _fit_label_model(docs: DataFrame, applier: LabellingFunctionApplier) -> LabelModel:
    """Fit the label model on all documents, collecting at most three rows per vote pattern."""
    vote_bitmask = map_texts(
        "text", "long", lambda: lambda texts: applier.read(texts).ballots()
    )
    counts = (
        docs.select(vote_bitmask.alias("ballot"), "label")
        .groupBy("ballot", "label")
        .count()
    )
    table = counts.toArrow().sort_by([("ballot", "ascending"), ("label", "ascending")])
    votes = unpack_vote_bitmasks(table["ballot"].to_numpy(), len(applier.voters))
    return LabelModel.fit(votes, table["count"].to_numpy(), table["label"].to_numpy())


def _posterior(applier: LabellingFunctionApplier, model: LabelModel) -> Column:
    def predict_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.posterior(applier.read(texts).votes.astype(int)))

    return coalesce("label", map_texts("text", "double", lambda: predict_batch))


def _group_by_features(
    examples: DataFrame, applier: LabellingFunctionApplier
) -> pa.Table:
    """Aggregate examples by feature vector. Texts with no votes or matching terms share one row."""

    def extract_features(texts: pa.Array) -> pa.Array:
        rows, columns, values = _build_sparse_features(applier.read(texts))
        entries = pa.record_batch(
            {"column": columns, "value": values}
        ).to_struct_array()
        return to_list_array(rows, entries, len(texts))

    features = map_texts(
        "text", "array<struct<column:long,value:double>>", lambda: extract_features
    )
    grouped = examples.select(features.alias("features"), "toxic").groupBy("features")
    return grouped.agg(
        count("*").alias("texts"), F.sum("toxic").alias("toxic")
    ).toArrow()


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    *,
    extra_lfs: Sequence[LabellingFunction] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> ToxicityModel:
    """Train a toxicity model on documents and optional hand labels (``doc_id``, ``toxic`` 0 or 1).

    The label model uses vote counts from all documents. Lexicons and weights are fitted on a
    hash-based sample of at most ``sample_rows`` labelled and ``sample_rows`` arbitrary documents,
    deduplicated by text. Scores depend only on the text.

    Null labels and labels for unknown or null ids are ignored. Conflicting labels resolve to toxic.
    A model trained on an empty corpus classifies nothing as toxic.
    """
    spark = docs.sparkSession
    if labels is None:
        labels = create_local_dataframe(spark, [], "doc_id long, toxic int")
    texts = docs.select("doc_id", null_to_empty("text").alias("text"))
    sampled_ids = broadcast(_sample_training_ids(texts, labels, sample_rows))
    by_text = texts.join(sampled_ids, "doc_id").groupBy("text")
    examples = spill(by_text.agg(F.max("label").alias("label")))

    labelled = examples.dropna(subset="label").withColumnRenamed("label", "toxic")
    base_applier = LabellingFunctionApplier(
        [*build_labelling_functions(learn_lexicon(labelled)), *extra_lfs]
    )
    label_model = _fit_label_model(
        texts.join(sampled_ids, "doc_id", "left"), base_applier
    )

    posterior = spill(
        examples.select("text", _posterior(base_applier, label_model).alias("toxic"))
    )
    applier = LabellingFunctionApplier(base_applier.voters, learn_lexicon(posterior))
    num_features = 1 + len(applier.voters) + len(applier.terms)
    return ToxicityModel(
        applier,
        label_model,
        _fit_weights(_group_by_features(posterior, applier), num_features),
    )
