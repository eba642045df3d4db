"""Tests for query plan and scratch storage properties that affect execution on a cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from shelfloom.operators.cleaning import clean_catalog, clean_reviews
from shelfloom.operators.features import product_features, with_review_features
from shelfloom.operators.parsing import load_catalog, load_reviews
from shelfloom.operators.terms import term_occurrences
from shelfloom.plans import features, reports
from shelfloom.plans.inputs import read_catalog, read_reviews
from shelfloom.sizing import repartition_small_scan
from shelfloom.sources.datasets import read_table
from shelfloom.sources.scratch import ensure_checkpoint_dir, new_scratch_path


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tables, plan_of):
    plan = plan_of(features.product_popularity(spark, tables), "formatted")
    assert "GreaterThanOrEqual(rating,1.0)" in plan and "IsNotNull(user_id)" in plan
    assert not re.search(r"ReadSchema: .*(text|description|features):", plan)


def test_each_line_is_parsed_once_without_a_shuffle(spark, tables, plan_of):
    reviews_df = clean_reviews(load_reviews(read_table(spark, tables, "review_lines")))
    catalog_df = clean_catalog(load_catalog(read_table(spark, tables, "catalog_lines")))
    for plan in map(plan_of, (reviews_df, catalog_df)):
        assert plan.count(',{"asin":') == 1
        assert "Exchange" not in plan and "Python" not in plan


def test_product_features_use_one_join_and_no_python_udfs(spark, tables, plan_of):
    plan = plan_of(
        product_features(read_catalog(spark, tables), read_reviews(spark, tables))
    )
    assert plan.count("Join") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_counting_terms_tokenizes_once(spark, tables, plan_of):
    assert plan_of(term_occurrences(read_catalog(spark, tables))).count("UDF(") == 1


def test_repartitions_small_scans_but_skips_tiny_ones(spark, tables, larger_tables):
    tiny_df, small_df = (
        read_table(spark, data_dir, "reviews") for data_dir in (tables, larger_tables)
    )
    assert repartition_small_scan(tiny_df) is tiny_df
    assert (
        repartition_small_scan(small_df).select(spark_partition_id()).distinct().count()
        > 1
    )


def test_top_n_limit_is_applied_before_shuffle(spark, tables, plan_of):
    plan = plan_of(reports.top_products_by_category(spark, tables))
    assert re.search(r"WindowGroupLimit \[category.*20, Partial", plan)


def test_skewed_catalog_key_is_distributed_across_tasks(spark, tables):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_key = when(col("id") % 2 == 0, col("id").cast("string")).otherwise("hot")
    catalog_df = session.range(400_000, numPartitions=8).select(
        join_key.alias("parent_asin")
    )
    joined_df = with_review_features(catalog_df, read_reviews(session, tables))
    by_task = joined_df.withColumn("task", spark_partition_id()).groupBy("task")
    hot_key_counts_df = by_task.agg(count_if(col("parent_asin") == "hot"))
    assert [count for _, count in hot_key_counts_df.collect() if count] == [25_000] * 8


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = new_scratch_path(spark, "x")
    second = new_scratch_path(spark, "x")
    assert first != second and first.startswith(ensure_checkpoint_dir(spark))


@pytest.mark.parametrize(
    ("registered", "changed"),
    [(None, True), ("file:/tmp/1", True), ("hdfs://x/shared/1", False)],
)
def test_checkpoint_dir_follows_spark_config(registered, changed):
    calls = []
    context = SimpleNamespace(
        getCheckpointDir=lambda: registered, setCheckpointDir=calls.append
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    assert calls == ["hdfs:///shared"] * changed


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
