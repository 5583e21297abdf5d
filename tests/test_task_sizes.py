"""Verify that large sources are split across many tasks regardless of the caller's session config."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from starloom import schemas
from starloom.sources import sizing
from starloom.sources.extracts import ParquetSource
from tests.campus import create_campus_source
from tests.support import (
    create_arrow_table,
    assert_tables_equal,
    collect_sorted_rows,
    settings,
)

LINE_COUNT = 24_000


@pytest.fixture
def large_source(spark, tmp_path, monkeypatch):
    """Return a source directory whose plan lines table is sized for eight tasks."""
    tables = {
        schemas.PLANS: [
            (plan_id, plan_id, 1, "2024-08-12") for plan_id in range(LINE_COUNT // 3)
        ],
        schemas.LINES: [
            (n // 3, n % 3 + 1, "ADD", "2024-08-01") for n in range(LINE_COUNT)
        ],
    }
    source_dir = create_campus_source(spark, tmp_path / "source", tables).folder
    lines_path = Path(source_dir) / f"{schemas.LINES.name}.parquet"
    pq.write_table(pq.read_table(lines_path), lines_path, row_group_size=1000)
    monkeypatch.setattr(sizing, "TASK_BYTES", lines_path.stat().st_size // 8)
    return source_dir


def test_large_row_groups_are_split_across_tasks_without_data_loss(
    spark, tmp_path, monkeypatch
):
    lines = [(n // 2, n % 7 or None, "ADD", None) for n in range(9001)] + [
        (None,) * 4
    ] * 3
    table = create_arrow_table(schemas.LINES.types, lines)
    table_dir = tmp_path / f"{schemas.LINES.name}.parquet"
    table_dir.mkdir()
    pq.write_table(table[:8500], table_dir / "large.parquet", row_group_size=7000)
    pq.write_table(table[8500:], table_dir / "small.parquet")
    pq.write_table(table[:0], table_dir / "empty.parquet")
    monkeypatch.setattr(sizing, "TASK_BYTES", 4096)

    lines_df = ParquetSource(spark, str(tmp_path)).read(schemas.LINES)
    assert_tables_equal(lines_df.toArrow(), table)
    assert (
        max(
            count
            for _, count in collect_sorted_rows(
                lines_df.groupBy(spark_partition_id()).count()
            )
        )
        <= 2048
    )


def test_preserves_caller_config_for_smaller_partitions(spark, large_source):
    with settings(spark, shuffle_partitions="500", files_maxPartitionBytes="1k"):
        tuned_session = ParquetSource(spark, large_source).spark
    assert tuned_session.conf.get("spark.sql.shuffle.partitions") == "500"
    assert tuned_session.conf.get("spark.sql.files.maxPartitionBytes") == "1024"


def test_small_source_reuses_caller_session(spark, tmp_path):
    assert create_campus_source(spark, tmp_path).spark is spark
