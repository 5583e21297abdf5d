"""Test that line jobs avoid task skew when duplicates of one line make up a third of all lines.

A heavily duplicated request or log entry must not cause task skew either.

Task metrics are read from Spark's event log, with automatic broadcast joins disabled.
"""

import json
from collections import defaultdict
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from starloom import schemas
from starloom.plans import dimensions, facts, steps
from tests.support import ALL_TABLES, settings


@pytest.fixture(scope="module")
def hot_source(larger_sample_dir, tmp_path_factory):
    """Create a skewed source and return its directory and the number of duplicates added."""
    folder = tmp_path_factory.mktemp("hot")
    for spec in set(ALL_TABLES) - {schemas.LINES}:
        (folder / f"{spec.name}.parquet").symlink_to(
            f"{larger_sample_dir}/{spec.name}.parquet"
        )
    lines = pq.read_table(f"{larger_sample_dir}/detail_frs.parquet")
    duplicates = lines.drop_null().take([100] * (len(lines) // 2))
    pq.write_table(pa.concat_tables([lines, duplicates]), folder / "detail_frs.parquet")
    return str(folder), len(duplicates)


def cluster_like_settings(spark):
    return settings(
        spark,
        autoBroadcastJoinThreshold="-1",
        shuffle_partitions="32",
        adaptive_coalescePartitions_enabled="false",
        adaptive_advisoryPartitionSizeInBytes="16k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="16k",
    )


@contextmanager
def task_metrics(spark, folder):
    """Yield a mapping of stage ID to task metrics, populated when the context exits."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    metrics_by_stage = defaultdict(list)
    conf = context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        yield metrics_by_stage
    finally:
        context.listenerBus().waitUntilEmpty(60_000)
        context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if line.startswith('{"Event":"SparkListenerTaskEnd"'):
            event = json.loads(line)
            metrics_by_stage[event["Stage ID"]].append(event["Task Metrics"])


@pytest.mark.parametrize(
    "job",
    [
        steps.lines_with_plans,
        dimensions.line_version_as_of,
        facts.fact_enrolment_per_line,
    ],
)
def test_job_avoids_shuffle_skew_and_redundant_writes(spark, hot_source, tmp_path, job):
    source_dir, duplicate_count = hot_source
    with cluster_like_settings(spark), task_metrics(spark, tmp_path) as stages:
        output_count = job(spark, source_dir).toArrow().num_rows

    records_read = [
        [t["Shuffle Read Metrics"]["Total Records Read"] for t in s]
        for s in stages.values()
    ]
    large_stages = [counts for counts in records_read if sum(counts) >= duplicate_count]
    assert large_stages and all(
        max(counts) < sum(counts) / 10 for counts in large_stages
    )
    records_written = [
        sum(t["Output Metrics"]["Records Written"] for t in s) for s in stages.values()
    ]
    assert sum(count >= output_count for count in records_written) <= 1
