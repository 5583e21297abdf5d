"""Tests for session cloning, used so multi-load jobs release completed steps' shuffle files."""

import time
from pathlib import Path
from starloom.session import clone_session
from tests.support import settings


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def test_cloned_session_inherits_config_without_modifying_original(spark):
    with settings(spark, shuffle_partitions="5", session_timeZone="Asia/Jakarta"):
        clone = clone_session(spark, {"spark.sql.shuffle.partitions": "7"})
        assert clone.conf.get("spark.sql.session.timeZone") == "Asia/Jakarta"
        assert [s.conf.get("spark.sql.shuffle.partitions") for s in (spark, clone)] == [
            "5",
            "7",
        ]
