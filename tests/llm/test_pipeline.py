"""End-to-end tests for the corpus pipeline. The insults and the secret token are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from forecourt.llm.credentials import MASK
from forecourt.llm.queries import BPE_FILE
from forecourt.llm.tables import resolve_tokenizer_path
from forecourt.session import create_local_dataframe
from forecourt.sources.tables import VersionedDataset
from tests.llm.corpus import (
    collect_row_counts,
    frame,
    make_edge_case_rows,
    generate_text,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, folder, rows, labels):
    docs = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    frame(spark, docs, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    create_local_dataframe(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_pipeline_applies_all_stages_and_resumes_after_failure(
    spark, tmp_path, monkeypatch
):
    clean_rows = [(n, generate_text(n, 80)) for n in range(200)] + [
        (200, generate_text(200, 3000))
    ]
    toxic_rows = [
        (n, f"{generate_text(n, 80)} stupid worthless loser") for n in range(300, 330)
    ]
    duplicate_rows = [
        (400, generate_text(0, 80)),
        (401, generate_text(200, 3000) + " more"),
    ]
    secret_row = (500, "the token = '0123456789abcdef0123' leaked")
    labels = [(n, 0) for n in range(50)] + [(n, 1) for n in range(300, 310)]
    data_dir = write_corpus(
        spark,
        tmp_path,
        [*clean_rows, *toxic_rows, *duplicate_rows, secret_row, *make_edge_case_rows()],
        labels,
    )
    output_dir = str(tmp_path / "output")
    stages = list(corpus_pipeline.STAGES)

    def fail(*_):
        raise InterruptedError

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:2], ("secrets", fail)])
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("toxicity", fail), *stages[1:]])
    pieces = corpus_pipeline.run(spark, data_dir, output_dir)

    expected_doc_ids = {*range(201), 500, 9000, *range(9003, 9009), None}
    assert collect_row_counts(pieces.where("start = 0"), "doc_id") == {
        (doc_id,): 1 for doc_id in expected_doc_ids
    }
    masked = VersionedDataset(spark, f"{output_dir}/secrets").read()
    assert masked.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
    text = f"the token = '{MASK}' leaked"
    assert collect_row_counts(masked.where("doc_id = 500"), "text", "n_chars") == {
        (text, len(text)): 1
    }

    sequences = corpus_pipeline.write_sequences(spark, data_dir, output_dir)
    assert collect_row_counts(sequences, "sequence_id") == dict.fromkeys(
        collect_row_counts(pieces, "sequence_id"), 1
    )
    ids = np.frombuffer(
        sequences.where("array_contains(doc_ids, 500)").first().ids, "<u4"
    )
    assert len(ids) == 2048
    assert text in Tokenizer.from_file(resolve_tokenizer_path(BPE_FILE)).decode(
        ids.tolist()
    )
    corpus_pipeline.write_sequences(spark, data_dir, output_dir)
    assert VersionedDataset(spark, f"{output_dir}/sequences").count() == 1


def test_empty_table(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
