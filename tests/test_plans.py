"""Tests for physical plan properties that matter for performance on large tables."""

import re

import pytest
from pyspark.sql.functions import col

from forecourt.operators import names, price_requests
from forecourt.operators.embeddings import with_name_embedding
from forecourt.operators.incremental import (
    filter_by_key_ranges,
    filter_new_rows,
    find_existing_keys,
)
from forecourt.plans import charts
from forecourt.plans.common import read_encoder, read_listings
from forecourt.session import QUERY_SETTINGS, spill
from forecourt.sources.inputs import Inputs
from tests.support import get_final_plan


def find_shuffles(plan):
    return re.findall(r"\bExchange (?:hash|range|Round|Single).*", plan)


def test_cleaning_pushes_down_filters_and_prunes_columns_before_shuffle(
    spark, small_dir
):
    plan = get_final_plan(charts.top_brand_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(" in plan and "TakeOrderedAndProject" in plan
    assert len(find_shuffles(plan)) == 2
    assert "listing_url" not in plan[: plan.rindex("Exchange")]


def test_small_word_vectors_are_applied_without_a_shuffle(spark, small_dir):
    embedded_df = with_name_embedding(
        read_listings(spark, small_dir), read_encoder(spark, small_dir)
    )
    plan = get_final_plan(embedded_df)
    assert not find_shuffles(plan) and plan.count("ArrowEvalPython") == 1


def test_form_options_lookup_uses_broadcast_hash_join(spark, small_dir):
    inputs = Inputs(spark, small_dir)
    validated_df = price_requests.validate(
        inputs.read("price_requests"), inputs.read("form_options")
    )
    plan = get_final_plan(validated_df)
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_existing_keys_are_semi_joined_with_small_batch_before_shuffle(spark):
    existing_df = spark.range(5_000_000).select((col("id") * 2).alias("key"))
    new_df = filter_new_rows(spill(spark.range(4).toDF("key")), existing_df, "key")
    plan = get_final_plan(new_df)
    assert sorted(new_df.collect()) == [(1,), (3,)]
    assert re.search(
        r"BroadcastHashJoin .*LeftSemi", plan[plan.rindex("Exchange hash") :]
    )


def test_batch_key_ranges_are_pushed_down_to_scan(spark):
    batch_df = spark.range(3).union(spark.range(90_000, 90_005))
    pruned_df = filter_by_key_ranges(spill(spark.range(100_000)), batch_df, "id")
    assert pruned_df.count() == 8 and "PushedFilters: [Or(And(" in get_final_plan(
        pruned_df
    )


@pytest.fixture
def cramped(spark):
    """Return a session with auto-broadcast disabled and 8 KB AQE partition and skew thresholds."""
    session = spark.newSession()
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    for name, value in (QUERY_SETTINGS | overrides).items():
        session.conf.set(name, value)
    return session


def test_hot_key_is_deduplicated_before_shuffle_when_batch_is_not_broadcast(cramped):
    existing_df = cramped.range(0, 90_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    matched_df = find_existing_keys(cramped.range(3000).toDF("key"), existing_df, "key")
    plan = get_final_plan(matched_df)
    assert re.search(
        r"SortMergeJoin(?s:.*)Exchange hash.*\n.*HashAggregate.*\n.*Project", plan
    )
    assert matched_df.count() == 2001


def test_tfidf_uses_skew_join_for_common_word_when_counts_are_not_broadcast(cramped):
    names_df = cramped.range(0, 100_000, 1, 8).selectExpr(
        "concat('auto x', id) AS name", "1L AS cars"
    )
    assert "skew=true" in get_final_plan(names.compute_tfidf(names_df))
