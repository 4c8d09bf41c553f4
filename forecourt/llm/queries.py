"""Audit reports that apply each corpus operator to a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    transform,
)

from forecourt.llm import credentials, packing, sentence_pieces, sharding, simhash
from forecourt.llm.batches import null_to_empty
from forecourt.llm.context_tree import ContextTree
from forecourt.llm.inner_products import top_inner_products
from forecourt.llm.nearest_neighbours import nearest_neighbours
from forecourt.llm.tables import (
    in_fold,
    read_table,
    ensure_min_partitions,
    resolve_tokenizer_path,
)
from forecourt.llm.toxicity.classifier import THRESHOLD, ToxicityModel, train_toxicity
from forecourt.llm.warc import WarcArchive, payload_digest
from forecourt.llm.word_frequencies import WordFrequencies
from forecourt.session import join_lookup, new_scratch_path

QUERY_ID_MODULUS = 100
NUM_NEIGHBOURS = 10
NUM_SHARDS = 40
EOS_TOKEN_ID = 1
BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _read_vectors_and_queries(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    vectors_df = read_table(spark, data_dir, "embeddings")
    return vectors_df, vectors_df.where(col("vec_id") % QUERY_ID_MODULUS == 0)


def _listed(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
    )


def _count_spans(kind: str) -> Column:
    return size(F.filter("spans", lambda span: span.kind == kind)).cast("long")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document the strong finding counts by kind, their span digest, and all spans."""
    strong_spans = F.filter("spans", lambda span: ~span.weak)
    return credentials.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_count_spans(kind).alias(f"n_{kind}") for kind in credentials.STRONG_KINDS),
        sha2(_listed(strong_spans), 256).alias("base_sha256"),
        _listed(col("spans")).alias("spans"),
        (size("spans") - size(strong_spans)).cast("long").alias("n_linked"),
    )


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back via the index, and summarise each one."""
    archive = WarcArchive.write(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archive")
    )
    return archive.read_pages().select(
        "page_id",
        length("payload").cast("long").alias("payload_bytes"),
        payload_digest(col("payload")).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def euclidean_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 approximate nearest neighbours of every 100th embedding."""
    neighbours_df = nearest_neighbours(
        *_read_vectors_and_queries(spark, data_dir), NUM_NEIGHBOURS
    )
    return neighbours_df.withColumnRenamed("distance", "score")


def highest_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact top 10 matches by fixed-point inner product for every 100th embedding."""
    return top_inner_products(
        *_read_vectors_and_queries(spark, data_dir), NUM_NEIGHBOURS
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards whose row counts differ by at most one.

    ``size`` includes 16 bytes of framing per record. ``grown_shard``, the key-only assignment for
    41 shards, is null because load balancing makes a row's shard depend on the other rows.
    """
    text_bytes = null_to_empty("text").cast("binary")
    records_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return sharding.assign_shards(records_df, "doc_id", NUM_SHARDS).select(
        *records_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _is_toxicity_holdout() -> Column:
    return in_fold(2, 4)


def train_toxicity_model(
    spark: SparkSession, docs_df: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train the toxicity model on the labels in ``data_dir``, holding out 25% for testing."""
    labels_df = read_table(spark, data_dir, "labels")
    return train_toxicity(docs_df, labels_df.where(~_is_toxicity_holdout()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    docs_df = _read_documents(spark, data_dir)
    score = train_toxicity_model(spark, docs_df, data_dir).score()
    scored_df = docs_df.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= THRESHOLD).cast("int"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under context-tree weighting and a unigram baseline.

    Both models lowercase ASCII letters and are trained with 20% of the documents held out.
    """
    docs_df = _read_documents(spark, data_dir)
    is_holdout = in_fold(1, 5)
    train_df = docs_df.where(~is_holdout)
    unigram_model = WordFrequencies.fit(train_df)
    join_key = struct("doc_id", "text_hash").alias("identity")
    baseline_df = unigram_model.score(docs_df).select(
        join_key, "n_tokens", "n_known", col("log10_probability").alias("base_score")
    )
    scored_df = (
        ContextTree.fit(train_df, fold_case=True).score(docs_df).select("*", join_key)
    )
    return join_lookup(
        scored_df, baseline_df.dropDuplicates(["identity"]), ["identity"]
    ).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(unigram_model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def _build_document_chunks(docs_df: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return packing.chunk_documents(
        docs_df, resolve_tokenizer_path(BPE_FILE, tokenizer_dir), EOS_TOKEN_ID
    )


def build_packing_manifest(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the 2048-token sequences and its token checksum."""
    return packing.pack_pieces(
        packing.replace_ids_with_checksum(
            _build_document_chunks(docs_df, tokenizer_dir)
        )
    )


def build_training_sequences(
    docs_df: DataFrame, manifest_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assemble sequences from documents and their packing manifest, padded with the EOS token."""
    packed_df = packing.restore_token_ids(
        manifest_df, _build_document_chunks(docs_df, tokenizer_dir)
    )
    return packing.assemble_sequences(packed_df, EOS_TOKEN_ID)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing manifest for all documents."""
    return build_packing_manifest(_read_documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id among its near duplicates."""
    clusters_df = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = sentence_pieces.PieceModel.load(resolve_tokenizer_path(SENTENCEPIECE_FILE))
    encoded_df = sentence_pieces.encode_pieces(_read_documents(spark, data_dir), model)
    return sentence_pieces.decode_pieces(encoded_df, model, into="decoded").select(
        "doc_id",
        size("ids").cast("long").alias("n_pieces"),
        "ids",
        (col("decoded") == null_to_empty("text")).alias("round_trip"),
    )
