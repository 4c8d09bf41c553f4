"""Spelling canonicalisation, label encoding and TF-IDF for car brands and model names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    count,
    explode,
    explode_outer,
    lit,
    log,
    lower,
    regexp_replace,
    size,
    sqrt,
    struct,
    zeroifnull,
    zip_with,
)

from forecourt.functions.text import normalise, words
from forecourt.operators.ordering import OrderedGroups
from forecourt.session import checkpoint, join_lookup, spill

MIN_TOKEN_LENGTH = 2


def count_model_names(cars: DataFrame) -> DataFrame:
    """Count the ``cars`` and distinct ``spellings`` for each normalised model ``name``."""
    spellings = cars.groupBy("car_model").count()
    return spellings.groupBy(normalise("car_model").alias("name")).agg(
        F.sum("count").alias("cars"), count("*").alias("spellings")
    )


def with_name_codes(names: DataFrame) -> DataFrame:
    """Add ``name_code``, each name's 0-based index in code-point order."""
    numbered = OrderedGroups.of(names, [], ["name"]).numbered("place").frame
    return numbered.select(*names.columns, (col("place") - 1).alias("name_code"))


def brand_spellings(cars: DataFrame) -> DataFrame:
    """Return each raw brand spelling with its sort position and normalised training key."""
    counts = cars.groupBy("brand").agg(count("*").alias("cars"))
    keyed = counts.withColumn("brand_key", normalise("brand"))
    per_key = OrderedGroups.of(keyed, ["brand_key"], ["brand"])
    spelling_counts = per_key.with_group_values(spellings=count("*")).frame
    ordered = OrderedGroups.of(
        spelling_counts.select(*keyed.columns, "spellings"), [], ["brand"]
    )
    return ordered.numbered("place").frame.select(
        "brand", col("place").cast("int"), "cars", "brand_key", "spellings"
    )


def find_brand_aliases(cars: DataFrame) -> DataFrame:
    """Map each raw brand to the most common spelling with the same alphanumeric characters.

    ``split_in_training`` flags spellings that still differ after normalisation, such as
    ``Marvex-Olt`` and ``MARVEX OLT``; the price model treats those as different brands.
    """
    counts = cars.groupBy("brand").agg(count("*").alias("cars"))
    spellings = spill(
        counts.withColumn("letters", array_join(words(normalise("brand")), ""))
    )
    most_common = F.min(struct(-col("cars"), "brand"))["brand"].alias("usual_spelling")
    keys_differ = normalise("brand") != normalise("usual_spelling")
    return join_lookup(
        spellings, spellings.groupBy("letters").agg(most_common), ["letters"]
    ).select("brand", "cars", "usual_spelling", keys_differ.alias("split_in_training"))


def _brand_key() -> Column:
    return regexp_replace(lower("brand"), r"[^\p{L}\p{N}]++", "")


def get_canonical_spellings(cars: DataFrame) -> DataFrame:
    """Return the most common spelling for each alphanumeric brand key (``letters``).

    Ties are broken by taking the spelling that sorts first.
    """
    most_common = F.min(struct(-col("count"), "brand"))["brand"].alias("usual_spelling")
    return (
        cars.groupBy("brand")
        .count()
        .groupBy(_brand_key().alias("letters"))
        .agg(most_common)
    )


def canonicalise_brands(cars: DataFrame, spellings: DataFrame) -> DataFrame:
    """Replace each brand with its stored canonical spelling, leaving unmatched brands unchanged."""
    joined = cars.withColumn("letters", _brand_key()).join(spellings, "letters", "left")
    return joined.withColumn("brand", coalesce("usual_spelling", "brand")).select(
        *cars.columns
    )


def _unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the tokens followed by their space-separated bigrams."""
    next_tokens = F.slice(tokens, 2, size(tokens))
    bigrams = zip_with(
        tokens, next_tokens, lambda left, right: concat(left, lit(" "), right)
    )
    return concat(tokens, array_compact(bigrams))


def compute_tfidf(names: DataFrame) -> DataFrame:
    """Compute the smoothed TF-IDF weight for each name and term, L2-normalised per name.

    Each car counts as a document, but each name is processed only once, weighted by ``cars``.
    """
    names = checkpoint(names.select("name", "cars"))
    n_documents = names.agg(zeroifnull(F.sum("cars"))).first()[0]
    # Repartition by name before tokenising so that term counts need no further shuffle. Set the
    # partition count explicitly, or AQE would coalesce the partitions because they are so small.
    n_partitions = max(
        names.rdd.getNumPartitions(), names.sparkSession.sparkContext.defaultParallelism
    )
    tokenised = (
        names.repartition(n_partitions, "name")
        .withColumn("tokens", words("name", MIN_TOKEN_LENGTH))
        .withColumn("terms", _unigrams_and_bigrams(col("tokens")))
    )
    document_counts = (
        tokenised.select("cars", explode(array_distinct("terms")).alias("term"))
        .groupBy("term")
        .agg(F.sum("cars").alias("document_count"))
    )
    term_counts = (
        tokenised.select("name", explode_outer("terms").alias("term"))
        .groupBy("name", "term")
        .agg(count("*").alias("term_count"))
    )
    tfidf = col("term_count") * (
        log((1 + n_documents) / (1 + col("document_count"))) + 1
    )
    norm = sqrt(F.sum(tfidf * tfidf).over(Window.partitionBy("name")))
    return join_lookup(term_counts, document_counts, ["term"]).select(
        "name", "term", "term_count", "document_count", (tfidf / norm).alias("weight")
    )
