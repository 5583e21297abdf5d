"""Test warehouse tables, scratch storage, CSV round trips and source validation."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import upper
from starloom.schemas import LINES, PAYMENTS, PLANS, SOURCE_TABLES
from starloom.sources.extracts import IncompleteSourceError
from starloom.sources.scratch import create_scratch_folder, scratch_scope, stage
from starloom.sources.tables import TableSpec
from tests.campus import create_campus_source
from tests.support import Stopped, create_df, collect_sorted_rows, stop_before_commit

NOTES = TableSpec("notes", id="bigint", note="string")
PARTITIONED_NOTES = TableSpec("notes", **NOTES.types).partitioned_by("id DIV 10")


def notes(spark, *rows):
    return create_df(spark, rows, **NOTES.types)


def test_missing_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(NOTES)
    assert (collect_sorted_rows(df), dict(df.dtypes)) == ([], NOTES.types)


def test_read_returns_latest_overwrite_and_subsequent_appends(spark, warehouse):
    table = warehouse.table(NOTES)
    assert table.append(notes(spark, (1, "a"), (2, "b"))) == 2
    snapshot_df = table.read()
    assert (
        table.replace(table.read().where("id = 2").withColumn("note", upper("note")))
        == 1
    )
    table.append(notes(spark, (3, None)))
    assert collect_sorted_rows(table.read()) == [(2, "B"), (3, None)]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (2, "b")]
    assert table.replace(notes(spark)) == 0
    assert collect_sorted_rows(table.read()) == []


def test_empty_append_leaves_no_files(spark, warehouse):
    assert warehouse.table(NOTES).append(notes(spark)) == 0
    assert not list(Path(warehouse.root).glob("notes/*"))


@pytest.mark.parametrize("write", ["append", "replace"])
def test_uncommitted_write_is_invisible_and_can_be_retried(spark, warehouse, write):
    warehouse.table(NOTES).append(notes(spark, (1, "old")))
    table = warehouse.for_run("second").table(NOTES)
    with stop_before_commit("notes"), pytest.raises(Stopped):
        getattr(table, write)(notes(spark, (2, "new")))
    assert (collect_sorted_rows(table.read()), table.written_by_run()) == (
        [(1, "old")],
        False,
    )
    getattr(table, write)(notes(spark, (2, "new")))
    assert (collect_sorted_rows(table.read_run()), table.written_by_run()) == (
        [(2, "new")],
        True,
    )


def test_partition_overwrite_is_atomic(spark, warehouse):
    table = warehouse.table(PARTITIONED_NOTES)
    table.append(notes(spark, (1, "a"), (11, "b"), (21, "c"), (None, "d")))
    updates_df = notes(spark, (2, "added"), (12, "instead"))
    with stop_before_commit("notes"), pytest.raises(Stopped):
        table.replace(updates_df, [1, 2])
    assert collect_sorted_rows(table.read([1, 2])) == [(11, "b"), (21, "c")]
    table.replace(updates_df, [1, 2])
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (1, "a"),
        (2, "added"),
        (12, "instead"),
    ]
    assert (table.parts_of(table.read()), table.scattered_parts(2)) == ([-1, 0, 1], [0])
    table.replace(notes(spark), [-1, 0, 1])
    assert (collect_sorted_rows(table.read()), table.highest()) == ([], 21)


def test_unpartitioned_table_without_max_key_marker_can_be_migrated(spark, warehouse):
    warehouse.table(NOTES).append(notes(spark, (1, "a"), (11, "b")))
    next(Path(warehouse.root).glob("notes/*/_HIGHEST_11")).unlink()
    table = warehouse.table(PARTITIONED_NOTES)
    assert (collect_sorted_rows(table.read([1])), table.highest()) == ([(11, "b")], 11)
    table.replace(notes(spark, (12, "c")), [1])
    assert collect_sorted_rows(table.read()) == [(1, "a"), (12, "c")]


def test_read_rejects_non_warehouse_directory(spark, warehouse):
    notes(spark, (1, "a")).write.parquet(f"{warehouse.root}/notes")
    with pytest.raises(ValueError, match="not a warehouse table"):
        warehouse.read(NOTES)


def test_read_fails_on_corrupt_file(spark, warehouse):
    warehouse.table(NOTES).append(notes(spark, (1, "a")))
    (Path(warehouse.table(NOTES).paths()[0]) / "part-damaged.parquet").write_text(
        "not parquet"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        warehouse.read(NOTES).collect()


def test_run_id_rejects_path_traversal(warehouse):
    with pytest.raises(ValueError, match="run id"):
        warehouse.for_run("../elsewhere").table(NOTES)


def test_scratch_scope_deletes_only_its_own_folders_on_exit(spark):
    outer_folder = create_scratch_folder(spark, "test")
    with scratch_scope():
        staged = stage(spark.range(5), highest=F.max("id"))
        files = [Path(uri.removeprefix("file://")) for uri in staged.rows.inputFiles()]
        assert (staged.size, staged.metrics) == (5, {"highest": 4})
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
    assert Path(outer_folder.path.removeprefix("file:")).exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "test"
        )


def test_csv_round_trip_preserves_text(spark, warehouse):
    # Synthetic values covering CSV edge cases.
    values = [
        None,
        "",
        " ",
        "\ta ",
        '"',
        '""',
        'a"b,',
        "\\",
        'a\\"',
        "\\N",
        "#x",
        "null",
        "é中",
    ]
    values += [
        "\n",
        "\r",
        "a\r\nb",
        "a\rb",
        "a\r",
        "\r\n",
        "a\n\nb",
        "x" * 100_000,
        "a\0b",
    ]
    table = warehouse.findings(NOTES, as_csv=True)
    table.replace(notes(spark, *enumerate(values)))
    assert collect_sorted_rows(table.read()) == list(enumerate(values))


def test_source_validation_reports_missing_columns_and_tables(spark, tmp_path):
    source = create_campus_source(spark, tmp_path)
    source.require(SOURCE_TABLES)
    extended_spec = TableSpec(PLANS.name, **PLANS.types, remarks="string")
    with pytest.raises(IncompleteSourceError, match="lacks frs.remarks, notes$"):
        source.require([PAYMENTS, extended_spec, NOTES])


def test_sequential_keys_compress_to_under_two_bytes_each(spark, warehouse):
    table = warehouse.table(TableSpec("numbers", id="bigint"))
    row_count = table.append(spark.range(200_000))
    assert table.folder.size() < 2 * row_count
