"""Test the generic operators against hand-computed and brute-force results."""

from collections import Counter
from datetime import date
from itertools import combinations, pairwise, product
from random import Random

import pytest
from pyspark.sql.functions import col, floor, lit

from starloom.operators import pairs, scd
from starloom.operators.components import connected_components
from starloom.operators.joins import (
    lookup_join,
    anti_join_small_batch,
    semi_join,
    anti_join,
)
from starloom.operators.keys import (
    has_unique_keys,
    get_max_key,
    assign_sequential_keys,
    assign_key_ranges,
    reserve_keys,
)
from starloom.operators.measures import pooled_prior_mean, prior_mean, with_rank
from starloom.operators.rows import first_per_key, latest_per_key, repeat_rows
from starloom.operators.sequences import pair_consecutive_rows
from starloom.operators.spelling import find_single_edit_edges
from tests.support import create_df, collect_sorted_rows, settings

VERSION_TYPES = {
    "id": "bigint",
    "code": "string",
    "seats": "int",
    scd.EFFECTIVE_DATE_COLUMN: "date",
    scd.EXPIRATION_DATE_COLUMN: "date",
    scd.CURRENT_FLAG_COLUMN: "string",
}


def brute_force_components(edges):
    components = []
    for edge in map(set, edges):
        overlapping = [nodes for nodes in components if nodes & edge]
        components = [nodes for nodes in components if not nodes & edge] + [
            edge.union(*overlapping)
        ]
    return sorted(
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    )


@pytest.mark.parametrize("tasks", [1, 7])
def test_ordered_keys_do_not_depend_on_partitioning(spark, tasks):
    df = spark.range(0, 500, 1, tasks).select((col("id") * 37 % 500).alias("value"))
    with settings(spark, adaptive_coalescePartitions_enabled=str(tasks == 1)):
        result = assign_sequential_keys(df, "key", after=10, order_by=["value"])
    assert result.size == 500
    assert collect_sorted_rows(result.rows) == [
        (value + 11, value) for value in range(500)
    ]


def test_keys_are_contiguous_with_empty_partitions_and_duplicate_rows(spark):
    df = spark.range(0, 900, 1, 9).where("id >= 150 AND (id < 300 OR id >= 610)")
    keyed_df = assign_sequential_keys(
        df.select(lit("same").alias("value")), "key", after=2**40
    ).rows
    assert [key for key, _ in collect_sorted_rows(keyed_df)] == list(
        range(2**40 + 1, 2**40 + 441)
    )


def test_reserved_keys_are_deterministic_and_contiguous(spark):
    df = spark.range(300).selectExpr("id", "if(id = 7, 5000, id % 4 + 1) AS copies")
    original_rows, repartitioned_rows = (
        collect_sorted_rows(
            repeat_rows(reserve_keys(input_df, "key", 10, "copies", ["id"]), key="key")
        )
        for input_df in (df, df.repartition(7))
    )
    assert original_rows == repartitioned_rows
    assert sorted(key for _, key in original_rows) == list(
        range(11, 11 + 750 - 4 + 5000)
    )


def test_key_ranges_are_contiguous_across_partitions(spark):
    df = spark.range(0, 300, 1, 7).selectExpr("id % 4 + 1 AS copies")
    repeated_df = repeat_rows(assign_key_ranges(df, "key", 10, "copies"), key="key")
    assert collect_sorted_rows(repeated_df) == [(key,) for key in range(11, 11 + 750)]


def test_assign_sequential_keys_on_empty_input(spark):
    result = assign_sequential_keys(
        create_df(spark, [], value="int"), "key", order_by=["value"]
    )
    assert (
        result.size,
        collect_sorted_rows(result.rows),
        get_max_key(result.rows, "key"),
    ) == (0, [], 0)


@pytest.mark.parametrize(
    ("keys", "unique"),
    [
        ([], True),
        ([*range(-70, 200), 2**63 - 1], True),
        ([*range(200), 63], False),
        ([-1, 5, -1], False),
        ([1, None], False),
    ],
)
def test_unique_key_check(spark, keys, unique):
    assert (
        has_unique_keys(create_df(spark, [(key,) for key in keys], key="bigint"), "key")
        is unique
    )


def test_null_keys_match_only_in_null_safe_joins(spark):
    df = create_df(spark, [(1,), (2,), (None,)], key="int")
    lookup_df = create_df(
        spark, [(1, "a"), (1, "b"), (None, "c")], key="int", value="string"
    )
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key")) == [
        (None, None),
        (1, "a"),
        (1, "b"),
        (2, None),
    ]
    assert collect_sorted_rows(lookup_join(df, lookup_df, "key", nulls_match=True))[
        0
    ] == (None, "c")
    assert collect_sorted_rows(semi_join(df, lookup_df, ["key"])) == [(None,), (1,)]
    assert collect_sorted_rows(anti_join(df, lookup_df, ["key"])) == [(2,)]
    assert collect_sorted_rows(anti_join_small_batch(df, lookup_df, ["key"])) == [(2,)]


def test_first_and_latest_rows_order_nulls_first_and_break_ties(spark):
    rows = [(1, 5, "b"), (1, 5, "a"), (1, None, "z"), (None, 2, None), (None, 2, "c")]
    df = create_df(spark, rows, key="int", turn="int", value="string")
    assert collect_sorted_rows(first_per_key(df, ["key"], ["turn"])) == [
        (None, 2, None),
        (1, None, "z"),
    ]
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["turn"])) == [
        (None, 2, "c"),
        (1, 5, "b"),
    ]


@pytest.mark.parametrize("counts", [[1, 3], [1, 1024, 1025, 2048, 5000]])
def test_repeat_rows(spark, counts):
    df = create_df(
        spark, [(count, count) for count in counts], value="int", copies="bigint"
    )
    repeated_df = repeat_rows(df, "copies", max(counts))
    assert collect_sorted_rows(repeated_df.groupBy("value").count()) == [
        (count, count) for count in counts
    ]


def test_prior_means_use_only_finite_values_of_earlier_periods(spark):
    rows = [(1, 1, 4.0), (1, 2, 3.0), (1, 2, float("nan")), (1, 3, 0.0), (1, None, 1.0)]
    grades_df = create_df(spark, rows, who="int", period="int", grade="double")
    targets_df = create_df(
        spark, [(1, 1, 9), (1, 2, 2), (1, 3, 1)], who="int", period="int", weight="int"
    )
    columns = ("who", "period", "grade")
    assert collect_sorted_rows(prior_mean(grades_df, targets_df, *columns)) == [
        (1, 1, None),
        (1, 2, 4.0),
        (1, 3, 3.5),
    ]
    assert collect_sorted_rows(pooled_prior_mean(grades_df, targets_df, *columns)) == [
        (1, 3.75)
    ]


def test_ties_share_a_rank_and_null_keys_form_a_group(spark):
    df = create_df(
        spark, [(None, 5), (None, 5), (None, 1), ("a", 0)], team="string", score="int"
    )
    ranked_rows = collect_sorted_rows(with_rank(df, ["team"], "score", "rank"))
    assert ranked_rows == [(None, 1, 3), (None, 5, 1), (None, 5, 1), ("a", 0, 1)]


def test_consecutive_pairs_cross_period_boundaries(spark):
    rng = Random(1)
    rows = [(rng.randrange(3), rng.randrange(400)) for _ in range(150)]
    df = create_df(spark, rows, key="int", time="int")
    pairs_df = pair_consecutive_rows(df, ["key"], ["time"], floor(col("time") / 10))
    expected = [
        (a[0], a[1], b[1]) for a, b in pairwise(sorted(set(rows))) if a[0] == b[0]
    ]
    assert (
        collect_sorted_rows(
            pairs_df.select("key", "earlier.time", "later.time").toDF(*"abc")
        )
        == expected
    )


@pytest.mark.parametrize("giants", [0, 1, 2])
def test_repeated_pairs_are_exact_with_skewed_groups(spark, monkeypatch, giants):
    monkeypatch.setattr(pairs, "BLOCK_SIZE", 4)
    rng = Random(giants)
    groups = [
        rng.sample(range(30), size) for size in [1, 2, 3, 4, 5] * 6 + [28] * giants
    ]
    members = [
        (group_id, item) for group_id, group in enumerate(groups) for item in group
    ]
    pair_counts = Counter(
        pair for group in groups for pair in combinations(sorted(group), 2)
    )
    item_counts = Counter(item for _, item in members)
    pairs_df = pairs.find_repeated_pairs(
        create_df(spark, members, bag="int", item="int"), "bag", "item"
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    ]
    assert collect_sorted_rows(pairs_df) == sorted(expected)


def test_components_of_long_chains_hubs_and_cycles(spark):
    rng = Random(2)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [*pairwise(range(200)), *pairwise(shuffled_nodes), (7, 7), (2000, 2000)]
    edges += [(3500, leaf) for leaf in range(3000, 3100)]
    edges += [
        (rng.randrange(4000, 4200), rng.randrange(4000, 4200)) for _ in range(150)
    ]
    components_df = connected_components(
        create_df(spark, edges, a="bigint", b="bigint")
    )
    assert collect_sorted_rows(components_df) == brute_force_components(edges)


def test_single_edit_components_match_brute_force(spark):
    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    alphabet = "abc\N{GRINNING FACE}"
    all_words = [
        "".join(word) for size in range(1, 7) for word in product(alphabet, repeat=size)
    ]
    words = [
        *Random(3).sample(all_words, 250),
        "xy",
        "yx",
        "q" * 3000,
        "q" * 2999 + "r",
    ]
    edges_df = find_single_edit_edges(
        create_df(spark, enumerate(words), id="int", word="string"), "id", "word"
    )
    expected_edges = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(words), 2)
        if is_one_edit_apart(a, b)
    ]
    assert collect_sorted_rows(
        connected_components(edges_df)
    ) == brute_force_components(expected_edges)


def test_overwrite_columns_can_set_null_and_does_not_insert_rows(spark):
    existing_df = create_df(
        spark, [(1, "a"), (2, None), (3, "c")], code="int", value="string"
    )
    snapshot_df = create_df(
        spark, [(1, None), (2, None), (4, "d")], code="int", value="string"
    )
    args = (existing_df, snapshot_df, ["code"], ["value"])
    assert collect_sorted_rows(scd.overwrite_columns(*args)) == [
        (1, None),
        (2, None),
        (3, "c"),
    ]
    assert collect_sorted_rows(scd.column_diff(*args)) == [(1, "value", "a", None)]


def test_replace_changed_does_not_reuse_surrogate_keys(spark):
    rows = [(1, "a", 1), (2, None, 1), (3, None, 2)]
    existing_df = create_df(spark, rows, id="bigint", code="string", seats="int")
    snapshot_df = create_df(spark, [(None, 1), ("b", 1)], code="string", seats="int")
    merged = scd.replace_changed(existing_df, snapshot_df, ["code"], ["seats"])
    assert collect_sorted_rows(merged.table) == [(1, "a", 1), (4, None, 1), (5, "b", 1)]
    assert (merged.new, merged.changed, merged.retired) == (1, 1, 2)


def test_merge_versions_preserves_expired_rows(spark):
    existing_df = create_df(
        spark,
        [
            (1, None, 10, "2024-01-01", "2024-02-01", "Expired"),
            (2, None, 20, "2024-02-01", "9999-12-31", "Current"),
            (3, "a", None, "2024-01-01", "9999-12-31", "Current"),
        ],
        **VERSION_TYPES,
    )
    snapshot_df = create_df(
        spark, [(None, 10), ("a", None), ("b", 5)], code="string", seats="int"
    )
    merged = scd.merge_versions(
        existing_df, snapshot_df, ["code"], ["seats"], date(2024, 3, 1)
    )
    assert collect_sorted_rows(merged.table) == [
        (1, None, 10, "2024-01-01", "2024-02-01", "Expired"),
        (2, None, 20, "2024-02-01", "2024-03-01", "Expired"),
        (3, "a", None, "2024-01-01", "9999-12-31", "Current"),
        (4, "b", 5, "2024-03-01", "9999-12-31", "Current"),
        (5, None, 10, "2024-03-01", "9999-12-31", "Current"),
    ]
    assert scd.find_invalid_versions(merged.table, ["code"]).isEmpty()


def test_detects_version_gaps_and_multiple_current_rows(spark):
    versions_df = create_df(
        spark,
        [
            (1, "gap", 1, "2024-01-01", "2024-01-31", "Expired"),
            (2, "gap", 2, "2024-02-01", "9999-12-31", "Current"),
            (3, "twice", 1, "2024-01-01", "9999-12-31", "Current"),
            (4, "twice", 2, "2024-02-01", "9999-12-31", "Current"),
        ],
        **VERSION_TYPES,
    )
    assert collect_sorted_rows(
        scd.find_invalid_versions(versions_df, ["code"]).select("id")
    ) == [(1,), (3,)]


def test_change_feed_reinserts_reappearing_keys_and_deletes_all_on_empty_snapshot(
    spark,
):
    observations = [
        (1, "a", 1),
        (2, None, 1),
        (2, None, 2),
        (2, None, 2),
        (1, "a", 3),
        (2, "b", 3),
    ]
    rows = [(member, value, f"2024-01-0{day}") for member, value, day in observations]
    snapshots_df = create_df(spark, rows, member="int", value="string", day="date")
    assert collect_sorted_rows(
        scd.build_change_feed(snapshots_df, "member", "day", date(2024, 1, 9))
    ) == [
        (1, "2024-01-02", "delete"),
        (1, "2024-01-03", "insert"),
        (1, "2024-01-09", "delete"),
        (2, "2024-01-03", "update"),
        (2, "2024-01-09", "delete"),
    ]
