"""Car model name embeddings from pretrained word vectors, fitted ones, or any text model."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    explode_outer,
    expr,
    lit,
    octet_length,
    shiftright,
    sqrt,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType

from forecourt.functions.text import normalise, words
from forecourt.session import join_lookup, spill

DEFAULT_SIZE = 16

# Word vector tables up to this size are broadcast; larger ones are joined.
BROADCAST_BYTES = 64 * 2**20


class Encoder(Protocol):
    """Encodes normalised names as fixed-size vectors; ``version`` changes when the vectors do."""

    size: int
    version: str

    def embed(self, rows: DataFrame) -> DataFrame:
        """Add an ``embedding`` column with the vector for each row's ``name``."""


def embedding_columns(size: int) -> list[str]:
    """Return one column name per embedding dimension."""
    return [f"embedding_{dim}" for dim in range(size)]


def widen(rows: DataFrame, size: int) -> DataFrame:
    """Replace the ``embedding`` array with one column per dimension."""
    exprs = (
        f"embedding[{dim}] AS {name}"
        for dim, name in enumerate(embedding_columns(size))
    )
    return rows.selectExpr("*", *exprs).drop("embedding")


def with_name_embedding(rows: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace ``car_model`` with the embedding columns of its normalised name."""
    normalised = rows.withColumn("name", normalise("car_model")).drop("car_model")
    return widen(encoder.embed(normalised), encoder.size).drop("name")


def _encode_distinct_names(
    rows: DataFrame, encode: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Encode each distinct name once and join the embeddings back to the input rows."""
    rows = spill(rows)
    encoded = encode(rows.select("name").distinct())
    return join_lookup(rows, encoded.select("name", "embedding"), ["name"], "left")


def _sum_and_normalise_vectors(
    texts: pa.ListArray, vocabulary: pa.Array, weights: np.ndarray
) -> pa.ListArray:
    """Return the L2-normalised sum of the in-vocabulary word vectors for each tokenised text."""
    word_ids = (
        pc.index_in(texts.flatten(), value_set=vocabulary).fill_null(-1).to_numpy()
    )
    text_ids = np.repeat(
        np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy()
    )
    in_vocabulary = word_ids >= 0
    sums = np.zeros((len(texts), weights.shape[1]))
    text_ids = text_ids[in_vocabulary]
    vectors = weights[word_ids[in_vocabulary]]
    for dim in range(weights.shape[1]):
        sums[:, dim] = np.bincount(text_ids, vectors[:, dim], len(texts))
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    np.divide(sums, norms, out=sums, where=norms > 0)
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * weights.shape[1]
    return pa.ListArray.from_arrays(offsets, sums.ravel())


@dataclass(frozen=True)
class WordVectors:
    """Encodes a name as the L2-normalised sum of its word vectors, or zeros if no word is known."""

    table: DataFrame

    @cached_property
    def _extent(self) -> Row:
        return self.table.agg(
            F.max(F.size("weights")).alias("size"),
            F.sum(octet_length("word") + 4 * F.size("weights")).alias("bytes"),
            F.hex(bit_xor(xxhash64("word", "weights"))).alias("digest"),
        ).first()

    @property
    def size(self) -> int:
        """The number of embedding dimensions."""
        return self._extent.size or DEFAULT_SIZE

    @property
    def version(self) -> str:
        """An identifier derived from a hash of the words and their weights."""
        return f"word-vectors-{self._extent.digest}"

    def encode_names(self, names: DataFrame) -> DataFrame:
        """Add ``words``, ``known_words`` and ``embedding`` to distinct rows with a ``name``."""
        sums_sql = ", ".join(
            f"zeroifnull(sum(double(weights[{i}])))" for i in range(self.size)
        )
        summed = (
            names.withColumn("word", explode_outer(words("name")))
            .join(self.table, "word", "left")
            .groupBy(*names.columns)
            .agg(
                count("word").alias("words"),
                count("weights").alias("known_words"),
                expr(f"array({sums_sql})").alias("total"),
            )
        )
        squared_norm = aggregate("total", lit(0.0), lambda acc, x: acc + x * x)
        unit_vec = transform("total", lambda x: x / col("length"))
        return (
            summed.withColumn("length", sqrt(squared_norm))
            .withColumn(
                "embedding", when(col("length") > 0, unit_vec).otherwise(col("total"))
            )
            .drop("total", "length")
        )

    @cached_property
    def _embedding_in_place(self) -> Column:
        """The embedding UDF expression, cached so that a stream broadcasts the vectors once."""
        table = self.table.select("word", "weights").toArrow()
        weights = pc.list_flatten(table["weights"]).to_numpy().reshape(-1, self.size)
        broadcast_vectors = self.table.sparkSession.sparkContext.broadcast(
            (table["word"].combine_chunks(), weights)
        )

        @arrow_udf(ArrayType(DoubleType()))
        def embed_words(texts: pa.Array) -> pa.Array:
            return _sum_and_normalise_vectors(texts, *broadcast_vectors.value)

        return embed_words(words("name"))

    def embed(self, rows: DataFrame) -> DataFrame:
        """Add ``embedding``, using a shuffle-free broadcast if the vectors fit, else joins."""
        if (self._extent.bytes or 0) <= BROADCAST_BYTES:
            return rows.withColumn("embedding", self._embedding_in_place)
        return _encode_distinct_names(rows, self.encode_names)


@dataclass(frozen=True)
class TextModelEncoder:
    """Runs any text encoder, such as a sentence transformer, once per distinct name.

    ``load`` is called once per Python worker. It returns a function that maps an array of texts to
    a matrix of shape ``(len(texts), size)``.
    """

    load: Callable[[], Callable[[np.ndarray], np.ndarray]]
    size: int
    version: str
    batch_size: int = 256

    def embed(self, rows: DataFrame) -> DataFrame:
        """Add an ``embedding`` column with the vector for each row's ``name``."""
        encode = predict_batch_udf(
            self.load, return_type=ArrayType(DoubleType()), batch_size=self.batch_size
        )
        return _encode_distinct_names(
            rows, lambda names: names.withColumn("embedding", encode("name"))
        )


def fit_word_vectors(
    names: DataFrame, seed: int, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Fit a ``WordVectors`` table by random indexing of distinct names, weighted by ``cars``.

    Each word gets a hash-based index vector, and a name's context vector is the sum of its words'
    index vectors. A word's vector is its mean context minus the global mean, L2-normalised, so
    words with similar co-occurrences get similar vectors. This takes one integer aggregation, which
    covers every word, never collects the vocabulary, and does not depend on partitioning.
    """

    def context_component(dim: int) -> Column:
        def add_word_hash(acc: Column, word: Column) -> Column:
            return acc + shiftright(xxhash64(lit(seed), lit(dim), word), 56)

        return aggregate("words", lit(0).cast("long"), add_word_hash)

    dim_cols = [f"value_{dim}" for dim in range(size)]
    contexts = names.withColumn("words", words("name")).select(
        "words",
        "cars",
        *(
            (col("cars") * context_component(i)).alias(c)
            for i, c in enumerate(dim_cols)
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("cars", *dim_cols)]
    sums = spill(
        contexts.withColumn("word", explode("words")).groupBy("word").agg(*sum_exprs)
    )
    totals = sums.agg(*sum_exprs).first()
    centred = array(
        *(
            col(name) / col("cars") - lit(totals[name]) / totals.cars
            for name in dim_cols
        )
    )
    norm = sqrt(aggregate("centred", lit(0.0), lambda acc, x: acc + x * x))
    # Use a fixed unit vector when a word's context equals the mean, e.g. with only one name.
    unit_vec = transform(
        "centred", lambda x: coalesce(try_divide(x, "length"), lit(size**-0.5))
    )
    with_norm = sums.withColumn("centred", centred).withColumn("length", norm)
    return with_norm.select("word", unit_vec.cast("array<float>").alias("weights"))
