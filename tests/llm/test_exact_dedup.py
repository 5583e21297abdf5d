"""Test exact deduplication and the digest index across multiple batches."""

import re

import pytest

from starloom.llm.exact_dedup import (
    DigestIndex,
    compute_digests,
    drop_exact_duplicates,
    flag_exact_duplicates,
)
from tests.llm.corpora import create_documents_df, generate_text
from tests.support import get_physical_plan, collect_sorted_rows


def verdicts(spark, rows, index=None):
    return collect_sorted_rows(
        flag_exact_duplicates(create_documents_df(spark, rows), index).drop("digest")
    )


def test_keeps_one_row_with_largest_id_per_text(spark):
    long_text = generate_text(0, 100_000)
    rows = [(1, None), (2, ""), (3, "a"), (3, "a"), (None, "a"), (3, "A"), (None, "b")]
    rows += [(5, long_text), (4, long_text), (6, long_text + " ")]
    assert verdicts(spark, rows) == [
        (None, None, 1, True),
        (None, 3, 3, False),
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 1, True),
        (3, 3, 3, False),
        (3, 3, 3, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
    ]
    deduped_df = drop_exact_duplicates(create_documents_df(spark, rows))
    expected = [
        (None, "b"),
        (2, ""),
        (3, "A"),
        (3, "a"),
        (5, long_text),
        (6, long_text + " "),
    ]
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        create_documents_df(spark, expected)
    )


def test_index_persists_across_instances(spark, tmp_path):
    index_dir = str(tmp_path / "an index")
    verdicts(spark, [(1, "a"), (2, "b")], DigestIndex(spark, index_dir, buckets=3))
    reopened_index = DigestIndex(spark, index_dir, buckets=5)
    batch = [(7, "a"), (8, "c"), (9, "c")]
    expected = [(7, 1, 1, False), (8, 9, 2, False)]
    for _ in range(2):
        assert verdicts(spark, batch, reopened_index) == [*expected, (9, 9, 2, True)]
    assert (reopened_index.buckets, reopened_index.read().count()) == (3, 3)
    assert (
        reopened_index.admit(
            compute_digests(create_documents_df(spark, [(10, "b"), (11, "d")]))
        )
        == 1
    )
    assert not spark.catalog.listTables(pattern="starloom*")


def test_bucketed_anti_join_does_not_shuffle_index(spark):
    index = DigestIndex(spark, buckets=3)
    digests_df = compute_digests(create_documents_df(spark, [(1, "a")]))
    index.admit(digests_df)
    plan = get_physical_plan(index.unseen(digests_df))
    assert "SortMergeJoin LeftAnti" in plan and "Bucketed: true" in plan
    assert not re.search(r"Exchange\nInput.*keep_id|Python|Arrow", plan)


def test_drops_duplicates_without_sorting_texts(spark, tmp_path):
    index = DigestIndex(spark)
    batch_dir = str(tmp_path / "delivery")
    verdicts(spark, [(0, "known")], index)
    expected = [(2, "a"), (1, "b"), (None, "c")]
    create_documents_df(
        spark, [*expected, (1, "a"), (None, "a"), (3, "known")]
    ).write.parquet(batch_dir)
    deduped_df = drop_exact_duplicates(spark.read.parquet(batch_dir), index)
    assert not re.search("Sort|Aggregate|Broadcast", get_physical_plan(deduped_df))
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        create_documents_df(spark, expected)
    )


@pytest.mark.parametrize("buckets", [2, 3])
def test_compaction_leaves_one_file_per_bucket(spark, tmp_path, buckets):
    index = DigestIndex(spark, str(tmp_path / "old index"), buckets=2)
    for start_id in (0, 30):
        index.admit(
            compute_digests(
                create_documents_df(
                    spark, [(n, str(n)) for n in range(start_id, start_id + 30)]
                )
            )
        )
    compacted_index = index.compact_into(str(tmp_path / "new"), buckets)
    assert len(list((tmp_path / "new").rglob("*.parquet"))) == buckets
    assert sorted(compacted_index.read().collect()) == sorted(index.read().collect())
    assert verdicts(spark, [(99, "7")], compacted_index) == [(99, 7, 1, False)]
    with pytest.raises(ValueError, match="already holds"):
        index.compact_into(str(tmp_path / "new"))


def test_empty_input_returns_no_rows(spark):
    assert verdicts(spark, []) == []
    assert drop_exact_duplicates(create_documents_df(spark, [])).collect() == []
