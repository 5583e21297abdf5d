"""Test the query plan properties needed to scale to large, skewed inputs."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from starloom import schemas
from starloom.operators import components
from starloom.operators.joins import lookup_join, anti_join
from starloom.operators.keys import assign_sequential_keys
from starloom.operators.pairs import blocked_join, find_repeated_pairs
from starloom.operators.rows import first_per_key, repeat_rows, sort_skewed_rows
from starloom.plans import reports, steps
from starloom.plans.dimensions.days import build_calendar
from starloom.plans.facts.common import filter_after_high_water_mark
from starloom.sources.extracts import ParquetSource
from starloom.streaming.runtime import (
    run_available_now,
    replay_table,
    create_temp_checkpoint_dir,
)
from tests.support import get_physical_plan, collect_sorted_rows, settings

UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoop|EvalPython|InPandas|SinglePartition"
)


@pytest.fixture(scope="module")
def source(spark, sample_dir):
    return ParquetSource(spark, sample_dir)


@pytest.fixture
def as_on_a_cluster(spark):
    """Disable automatic broadcast joins and scale AQE size thresholds down to the test data."""
    with settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="32",
        adaptive_forceOptimizeSkewedJoin="false",
        adaptive_advisoryPartitionSizeInBytes="16k",
        adaptive_coalescePartitions_enabled="false",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="16k",
    ):
        yield


def get_largest_task_share(df):
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    row_counts = [
        row_count for _, row_count, _ in collect_sorted_rows(partition_stats_df)
    ]
    return max(row_counts) / sum(row_counts)


def create_skewed_df(spark):
    """Return a DataFrame in which a third of the rows share one key."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    return spark.range(0, 150_000, 1, 16).select(
        key.alias("key"), xxhash64("id").alias("load")
    )


def test_lookup_join_splits_hot_key_after_aggregation_and_prior_lookup(
    spark, as_on_a_cluster
):
    skewed_df = create_skewed_df(spark)
    counts_df = skewed_df.groupBy("key").count()
    joined_df = lookup_join(
        lookup_join(skewed_df, counts_df, "key"), counts_df.toDF("key", "again"), "key"
    )
    assert get_largest_task_share(skewed_df.join(counts_df, "key", "left")) > 0.33
    assert get_largest_task_share(joined_df) < 0.1


def test_anti_join_splits_hot_key(spark, as_on_a_cluster):
    existing_keys_df = spark.range(1, 1000).toDF("key")
    assert (
        get_largest_task_share(
            anti_join(create_skewed_df(spark), existing_keys_df, ["key"])
        )
        < 0.1
    )


def test_repeat_rows_distributes_copies_across_tasks(spark, as_on_a_cluster):
    single_row_df = spark.range(1).withColumn("copies", lit(200_000))
    assert get_largest_task_share(repeat_rows(single_row_df, "copies", 200_000)) < 0.1


def test_skewed_sort_distributes_duplicates_and_keys_follow_sort_order(
    spark, as_on_a_cluster
):
    sorted_df = sort_skewed_rows(
        create_skewed_df(spark).select((col("key") % 100).alias("key")), ["key"]
    )
    assert get_largest_task_share(sorted_df) < 0.1
    keys, values = zip(
        *collect_sorted_rows(assign_sequential_keys(sorted_df, "number").rows)
    )
    assert keys == tuple(range(1, 150_001)) and list(values) == sorted(values)


def test_blocked_join_distributes_key_skewed_on_both_sides(spark, as_on_a_cluster):
    single_key_df = spark.range(2000).select((col("id") < 0).alias("key"), "id")
    pairs_df = blocked_join(
        single_key_df.toDF("key", "a"), single_key_df.toDF("key", "b"), ["key"]
    )
    assert pairs_df.count() == 2000**2
    assert get_largest_task_share(pairs_df) < 0.15


def test_first_per_key_uses_partial_aggregation(spark):
    plan = get_physical_plan(first_per_key(create_skewed_df(spark), ["key"]))
    assert "partial_min" in plan and "Window" not in plan


def test_find_repeated_pairs_does_not_expand_group_with_all_items(spark):
    large_group_df = spark.range(300_000).select(
        lit(-1).alias("bag"), col("id").alias("item")
    )
    members_df = large_group_df.union(
        spark.range(2).select(lit(1), col("id") * 299_999)
    )
    assert collect_sorted_rows(find_repeated_pairs(members_df, "bag", "item")) == [
        (0, 299_999, 2, 2, 2)
    ]


def test_connected_components_converges_on_chain_in_logarithmic_passes(
    spark, monkeypatch
):
    original_hook, passes = components._hook, []
    monkeypatch.setattr(
        components,
        "_hook",
        lambda edges_df: passes.append(1) or original_hook(edges_df),
    )
    roots_df = components.connected_components(
        spark.range(1024).select("id", col("id") + 1)
    )
    assert collect_sorted_rows(roots_df.groupBy("root").count()) == [(0, 1024)]
    assert len(passes) <= 11


def test_top_ten_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        reports.top_dropped_courses(spark, sample_dir)
    )


def test_high_water_mark_filter_is_pushed_down(source):
    log_df = filter_after_high_water_mark(
        source, schemas.DECISION_LOG, date(2024, 8, 20)
    ).read(schemas.DECISION_LOG)
    assert "GreaterThanOrEqual(tanggal,2024-08-21T00:00)" in get_physical_plan(log_df)


def test_email_filter_is_pushed_down(spark, sample_dir):
    assert "StringContains(email,@)" in get_physical_plan(
        steps.reachable_students(spark, sample_dir)
    )


def test_calendar_reads_one_column_per_table(source):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(build_calendar(source))
    )
    assert len(read_schemas) == 4 and not any(
        "," in columns for columns in read_schemas
    )


def test_replay_delivers_all_rows_across_micro_batches(source):
    batch_sizes = []
    writer = replay_table(source, schemas.LINES).writeStream
    writer = writer.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    run_available_now(writer, create_temp_checkpoint_dir(source.spark))
    assert (
        len(batch_sizes) == 3 and sum(batch_sizes) == source.read(schemas.LINES).count()
    )
