"""End-to-end CLI tests, from initial load to reporting."""

import shutil

import pytest

from starloom import schemas
from starloom.cli import main
from starloom.streaming.decisions import CURRENT_DECISIONS
from tests.campus import create_campus_source
from tests.support import collect_sorted_rows


@pytest.fixture
def source_dir(spark, tmp_path):
    return create_campus_source(spark, tmp_path / "source").folder


def test_load_refresh_audit_and_report(spark, source_dir, warehouse, tmp_path, capsys):
    path_args = ["--source", source_dir, "--warehouse", warehouse.root]
    main(["first-load", *path_args, "--load-date", "2024-09-01"])
    main(["audit", "unmatched-dates", *path_args])
    assert "2024-08-13" in capsys.readouterr().out
    main(["refresh", *path_args, "--only", "dim_date", "fact_approval", "--log-days"])
    main(["report", "approvals", *path_args[2:], "--output", str(tmp_path / "report")])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "report"))) == [
        (None, 2024, "Ganjil", 1, 0, 0, 0.0),
        ("Informatika", 2024, "Ganjil", 1, 1, 2, 1.0),
        ("Informatika", 2024, "Genap", 1, 1, 6, 1.0),
    ]


def test_stream_reads_landing_directory(source_dir, warehouse, tmp_path):
    (tmp_path / "landing" / "log_frs").mkdir(parents=True)
    shutil.copy(f"{source_dir}/log_frs.parquet", tmp_path / "landing" / "log_frs")
    path_args = [
        "--landing",
        f"{tmp_path}/landing",
        "--checkpoint",
        f"{tmp_path}/checkpoint",
    ]
    main(["stream", "latest-decisions", *path_args, "--warehouse", warehouse.root])
    assert CURRENT_DECISIONS.read(warehouse).count() == 3
    with pytest.raises(SystemExit, match="--source"):
        main(["stream", "enrolments", *path_args, "--warehouse", warehouse.root])


def test_ingest_loads_csv_dump(warehouse, tmp_path):
    (tmp_path / "dump.csv").write_text(
        "frs_id,kelas_id,action,tanggal\n1,2,ADD,2024-02-01\n"
    )
    main(["ingest", str(tmp_path / "dump.csv"), "--warehouse", warehouse.root])
    assert collect_sorted_rows(warehouse.read(schemas.LINES)) == [
        (1, 2, "ADD", "2024-02-01")
    ]
