"""Tests for weakly supervised toxicity detection. The insults and 'grolm' language are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from forecourt.llm import queries
from forecourt.llm.toxicity.classifier import THRESHOLD, train_toxicity
from forecourt.llm.toxicity.label_model import LabelModel
from forecourt.llm.toxicity.voters import (
    LabellingFunctionApplier,
    build_labelling_functions,
)
from forecourt.session import create_local_dataframe
from tests.llm.corpus import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    generate_text,
)
from tests.support import table_rows

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = [
    "you stupid loser",
    "Shut up, worthless IDIOT!",
    "pathetic scum, such a moron",
]


def make_english_rows():
    return [
        (n, f"{generate_text(n, 60)} {INSULTS[n % 3] * (n % 10 == 0)}")
        for n in range(600)
    ]


def rejected(model, docs):
    return {row.doc_id for row in docs.where(model.score() >= THRESHOLD).collect()}


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.15
    tpr = np.array([0.8, 0.6, 0.7, 0.5])
    fpr = np.array([0.05, 0.02, 0.1, 0.01])
    votes = rng.random((len(is_toxic), 4)) < np.where(is_toxic[:, None], tpr, fpr)
    correlated_votes = votes[:, 2] ^ (rng.random(len(is_toxic)) < 0.01)
    vote_patterns, counts = np.unique(
        np.column_stack([votes, correlated_votes]).astype(int),
        axis=0,
        return_counts=True,
    )
    model = LabelModel.fit(vote_patterns, counts, np.full(len(vote_patterns), np.nan))
    assert model.toxic_share() == pytest.approx(0.15, abs=0.02)
    assert model.accuracies()[:4, 0] == pytest.approx(1 - fpr, abs=0.02)
    assert model.accuracies()[:4, 1] == pytest.approx(tpr, abs=0.06)
    assert model.parents[4] == 2 or model.parents[2] == 4
    assert model.correlations()[2, 4] > 0.9 > 0.1 > abs(model.correlations()[0, 1])
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 1, 0, 1], [1, 1, 0, 0, 0]])
    )
    assert correlated_posterior < 0.2 and independent_posterior > 0.8


def test_labelling_functions_match_words_stems_and_phrases():
    applier = LabellingFunctionApplier(build_labelling_functions(["grolm*", "zurk"]))
    texts = ["«IDIOTS»", "trashcan zurks", "Grolmé, zurk!", "shut up, m0ron", ""]
    votes = applier.read(pa.array(texts)).votes
    assert [
        {lf.name for lf, vote in zip(applier.voters, row) if vote} for row in votes
    ] == [
        {"stupidity", "dense"},
        set(),
        {"learned_stems", "learned_words", "repeated", "dense"},
        {"dismissal", "masked"},
        set(),
    ]


def test_trains_on_seed_labelling_functions_only_and_keeps_edge_case_rows(spark):
    docs = frame(spark, make_english_rows() + make_edge_case_rows())
    model = train_toxicity(docs)
    clean_docs = frame(
        spark,
        [row for row in make_english_rows() if row[0] % 10] + make_edge_case_rows(),
    )
    assert collect_row_counts(model.keep_clean(docs), "*") == collect_row_counts(
        clean_docs, "*"
    )
    assert rejected(
        model, frame(spark, [(1, f"{generate_text(1, 400_000)} {INSULTS[2]}")])
    ) == {1}
    report = {row.voter: row for row in model.voter_report(spark).collect()}
    assert report["stupidity"].on_toxic > 0.9 and report["threat"].on_toxic < 0.1


def test_learns_new_language_from_labels_and_generalises_to_unseen_word_forms(
    spark, no_shortcuts
):
    def make_text(n):
        return generate_text(
            n, 60
        ) + f" grolm{generate_text(n, 1)} and Grolm{generate_text(-n, 1)}" * (
            n % 10 == 0
        )

    docs = frame(spark, [(n, make_text(n)) for n in range(900)])
    edge_case_labels = [(None, 1), (1, None), (2, 7), (10**9, 1), (0, 0), (0, 1)]
    labels = create_local_dataframe(
        spark,
        [(n, int(n % 10 == 0)) for n in range(400)] + edge_case_labels,
        LABEL_SCHEMA,
    )
    assert rejected(train_toxicity(docs, labels, sample_rows=300), docs) == set(
        range(0, 900, 10)
    )


def test_empty_table(spark):
    model = train_toxicity(
        frame(spark, []), create_local_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert model.keep_clean(frame(spark, [])).collect() == []
    assert rejected(model, frame(spark, make_edge_case_rows())) == set()


def test_held_out_f1_score_on_corpus(spark, corpus_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table_rows(corpus_dir, "labels")}
    scores = queries.toxicity_scores(spark, corpus_dir).collect()
    assert len(scores) == len(table_rows(corpus_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scores
    )
    outcomes = [
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    ]
    tp, fn, fp = (outcomes.count(pair) for pair in [(1, 1), (1, 0), (0, 1)])
    assert 2 * tp / (2 * tp + fn + fp) >= 0.8
