"""Tests that compare the keyed and ordering operators with plain Python on random data with a hot key."""

from collections import Counter
from functools import partial
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.operators import keyed, ordering
from tests.helpers import configured, make_df, plan_of, to_sorted_tuples

ROW_SCHEMA = "key string, step int, value double"
ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("HHHHHabÉｚ📈"),
        st.integers(0, 9),
        st.sampled_from([None, None, None, 1.0, 2.0, 3.0]),
    ),
    min_size=12,
    max_size=60,
)
DISTINCT_ROWS_STRATEGY = ROWS_STRATEGY.map(
    lambda rows: list({row[:2]: row for row in rows}.values())
)
few_examples = settings(max_examples=4, deadline=None, derandomize=True, database=None)


@pytest.fixture(scope="module", autouse=True)
def many_partitions(spark):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


def group_by_key(rows):
    return [
        list(group)
        for _, group in groupby(
            sorted(rows, key=lambda row: row[:2]), key=lambda row: row[0]
        )
    ]


@few_examples
@given(DISTINCT_ROWS_STRATEGY)
def test_first_and_latest_per_key_return_complete_rows(spark, rows):
    df = make_df(spark, ROW_SCHEMA, rows)
    assert to_sorted_tuples(keyed.latest_per_key(df, ["key"], "step")) == [
        group[-1] for group in group_by_key(rows)
    ]
    assert to_sorted_tuples(keyed.first_per_key(df, ["key"], "key", "step")) == [
        group[0] for group in group_by_key(rows)
    ]


@few_examples
@given(ROWS_STRATEGY)
def test_all_latest_per_key_keeps_ties_for_hot_and_regular_keys(spark, rows):
    expected = {
        row
        for group in group_by_key(rows)
        for row in group
        if row[1] // 4 == group[-1][1] // 4
    }
    get_latest = partial(
        keyed.all_latest_per_key,
        make_df(spark, ROW_SCHEMA, rows),
        ["key"],
        F.expr("step DIV 4"),
    )
    assert Counter(to_sorted_tuples(get_latest())) == Counter(expected)

    lookup_df = make_df(spark, "key string, name string", [("H", "H!"), ("a", "a!")])
    expected_joined = Counter(
        (*row, row[0] + "!") for row in expected if row[0] in "Ha"
    )
    assert Counter(to_sorted_tuples(get_latest(lookup=lookup_df))) == expected_joined


@few_examples
@given(DISTINCT_ROWS_STRATEGY)
def test_row_numbers_are_consecutive_across_partitions(spark, rows):
    numbered_df = ordering.with_row_number(
        make_df(spark, ROW_SCHEMA, rows), [F.desc("step"), "key"]
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert to_sorted_tuples(numbered_df) == [
        (row_number, *row) for row_number, row in enumerate(sorted_rows, 1)
    ]


@few_examples
@given(DISTINCT_ROWS_STRATEGY)
def test_fill_propagates_across_partitions(spark, rows):
    sorted_rows = sorted(rows, key=lambda row: row[:2])
    fill_value = next((row[2] for row in sorted_rows if row[2] is not None), None)
    expected = []
    for key, step, value in sorted_rows:
        fill_value = fill_value if value is None else value
        expected.append((key, step, fill_value))
    assert (
        to_sorted_tuples(
            ordering.fill_forward_backward(
                make_df(spark, ROW_SCHEMA, rows), ["key", "step"], ["value"]
            )
        )
        == expected
    )


def test_fill_within_and_across_groups(spark):
    df = make_df(
        spark,
        ROW_SCHEMA,
        [("A", 1, None), ("A", 2, 1.0), ("A", 3, None), ("B", 1, None), ("B", 2, 2.0)],
    )
    assert [
        row[2]
        for row in to_sorted_tuples(ordering.fill_forward(df, ["value"], "key", "step"))
    ] == [None, 1, 1, None, 2]
    assert [
        row[2]
        for row in to_sorted_tuples(
            ordering.fill_forward_backward(df, ["key", "step"], ["value"])
        )
    ] == [1, 1, 1, 1, 2]


def test_top_n_per_group_reports_exact_count_for_hot_key(spark):
    df = spark.range(20_001).selectExpr("if(id = 0, 'cold', 'hot') AS key", "id")
    top_df = ordering.top_n_per_group(df, "key", [F.desc("id")], 2, "id")
    assert to_sorted_tuples(top_df) == [
        ("cold", 0, 1, 1),
        ("hot", 19_999, 2, 20_000),
        ("hot", 20_000, 1, 20_000),
    ]


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(100_000).toDF("key")
    first_df, second_df = (
        keyed.with_new_ids(keys_df.repartition(num_partitions), ["key"], above=41)
        for num_partitions in (2, 5)
    )
    distinct_count, min_id = first_df.agg(F.count_distinct("id"), F.min("id")).first()
    assert distinct_count == 100_000 and min_id > 41
    assert first_df.exceptAll(second_df).isEmpty()


def make_skewed_df(spark, count):
    """Build a DataFrame with every row duplicated, half the rows on one hot key, and some null keys and steps."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 'H' WHEN id % 101 > 0 THEN string(id DIV 40) END AS key"
    df = spark.range(count).selectExpr(
        key_expr, "if(id % 3 = 0, NULL, 1) AS step", "double(id) AS value"
    )
    return df.union(df)


def max_partition_size(df):
    return max(
        size for _, size in to_sorted_tuples(df.groupBy(F.spark_partition_id()).count())
    )


@pytest.mark.parametrize("count", [5_000, 40_000])
def test_all_latest_per_key_bounds_partition_size(spark, count):
    df = make_skewed_df(spark, count)
    expected = to_sorted_tuples(keyed.all_latest_per_key(df, ["key"], "step"))
    with configured(spark, {"spark.riskloom.taskRows": 2_000}):
        latest_df = keyed.all_latest_per_key(df, ["key"], "step")
        assert (
            to_sorted_tuples(latest_df) == expected
            and max_partition_size(latest_df) <= 2_000
        )


@pytest.mark.parametrize("count", [5_000, 40_000])
def test_deduplicate_rows_bounds_partition_size(spark, count):
    df = make_skewed_df(spark, count)
    with configured(spark, {"spark.riskloom.taskRows": 2_000}):
        deduplicated_df = keyed.deduplicate_rows(df, ["key"])
        assert (
            to_sorted_tuples(deduplicated_df) == to_sorted_tuples(df.distinct())
            and max_partition_size(deduplicated_df) <= 2_500
        )


@pytest.mark.parametrize("tasks_per_core", [2, 5])
def test_lookup_join_scales_partition_count_with_lookup_size(spark, tasks_per_core):
    num_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    df = make_skewed_df(spark, 400)
    lookup_df = spark.range(num_tasks * 2_000).selectExpr(
        "string(id) AS key", "-id AS found"
    )
    expected = to_sorted_tuples(
        keyed.all_latest_per_key(df, ["key"], "step").join(lookup_df, "key")
    )
    with configured(
        spark,
        {"spark.riskloom.taskRows": 2_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        latest_df = keyed.all_latest_per_key(df, ["key"], "step", lookup=lookup_df)
        assert (
            plan_of(latest_df).count(f", {num_tasks}), REPARTITION_BY_NUM") == 2
            and to_sorted_tuples(latest_df) == expected
        )
