"""Tests for jump consistent hashing and slot assignment within shards."""

import re
from collections import Counter

import numpy as np

from starloom.llm.queries import document_shards
from starloom.llm.sharding import (
    assign_shards,
    jump_hash,
    find_moved_rows,
    write_shards,
)
from tests.llm.corpora import create_documents_df, make_edge_case_documents
from tests.support import get_physical_plan, collect_sorted_rows


def reference_jump_hash(key, num_shards):
    shard, next_shard = -1, 0
    while next_shard < num_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(sharded_df):
    assignments = collect_sorted_rows(sharded_df.select("shard", "slot"))
    sizes = Counter(shard for shard, _ in assignments)
    assert assignments == [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]


def test_adding_shard_stays_balanced_and_moves_keys_only_to_new_shard():
    keys = np.random.default_rng(0).integers(0, 2**64, 50_000, dtype=np.uint64)
    for num_shards in (1, 8, 100):
        before = jump_hash(keys, num_shards)
        after = jump_hash(keys, num_shards + 1)
        assert before[:500].tolist() == [
            reference_jump_hash(key, num_shards) for key in keys[:500].tolist()
        ]
        assert set(after[after != before]) == {num_shards}
        assert abs(np.bincount(after) * (num_shards + 1) / len(keys) - 1).max() < 0.2


def test_edge_case_rows_round_trip(spark, tmp_path):
    docs_df = create_documents_df(spark, make_edge_case_documents())
    written_df = write_shards(docs_df, str(tmp_path / "shards"), 3)
    assert collect_sorted_rows(written_df.drop("shard", "slot")) == collect_sorted_rows(
        docs_df.drop("shard", "slot")
    )
    assert (
        written_df[["doc_id", "shard"]].distinct().count()
        == docs_df[["doc_id"]].distinct().count()
    )
    assert_contiguous_slots(written_df)
    assert (
        collect_sorted_rows(
            write_shards(create_documents_df(spark, []), str(tmp_path / "none"), 3)
        )
        == []
    )


def test_hot_key_slot_assignment_is_distributed_across_tasks(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 0, id) AS source"
    )
    sharded_df = assign_shards(skewed_df, 4, key="source")
    assert re.search(
        r"row_number\(\) windowspecdefinition\(shard#\d+, cell#",
        get_physical_plan(sharded_df),
    )
    assert "SinglePartition" not in get_physical_plan(sharded_df)
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_rows(sharded_df) == collect_sorted_rows(
        assign_shards(skewed_df.repartition(5), 4, key="source")
    )


def test_job_identifies_rows_moved_by_resharding(spark, sample_dir):
    sharded_df = document_shards(spark, sample_dir)
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    assert_contiguous_slots(sharded_df)
    assert collect_sorted_rows(
        sharded_df[["doc_id", "size", "text_crc32"]]
    ) == collect_sorted_rows(
        docs_df.selectExpr("doc_id", "octet_length(text) + 1", "crc32(text)")
    )
    moved_df = sharded_df.where("grown_shard != shard").select("doc_id", "grown_shard")
    assert (
        collect_sorted_rows(moved_df)
        == collect_sorted_rows(find_moved_rows(docs_df, 8, 9).select("doc_id", "shard"))
        != []
    )
