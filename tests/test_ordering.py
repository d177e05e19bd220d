"""Check row numbering, running aggregates and pagination against plain Python results."""

from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    expr,
    spark_partition_id,
    when,
)

from shipstop.operators import ordering, paging
from shipstop.operators.ordering import (
    desc,
    max_preceding,
    min_following,
    number_rows,
    number_rows_by_group,
    build_ordered_groups,
    sum_preceding,
    sum_over_group,
)
from tests.support import assert_rows, make_df, rows

SMALL_INTS = st.none() | st.integers(-3, 3)
PAIRS = st.lists(st.tuples(SMALL_INTS, SMALL_INTS), min_size=30)


def nulls_first(value):
    return value is not None, value or 0


def sorted_pairs(pairs):
    """Sort pairs by the first value descending, then by the second ascending."""
    by_second = sorted(pairs, key=lambda pair: nulls_first(pair[1]))
    return sorted(by_second, key=lambda pair: nulls_first(pair[0]), reverse=True)


def largest_task_share(df) -> float:
    partition_sizes = df.groupBy(spark_partition_id()).agg(count_if(col("number") >= 0))
    counts = [count for _, count in rows(partition_sizes)]
    return max(counts) / sum(counts)


@given(PAIRS)
def test_row_numbers_are_consecutive_across_range_partitions(
    spark, force_slices, pairs
):
    df = make_df(spark, "`a b.` bigint, c bigint", pairs).repartition(3)
    expected = [
        (number, *pair) for number, pair in enumerate(sorted_pairs(pairs), start=1)
    ]
    assert_rows(number_rows(df, [desc("a b.")], "number", start=1), expected)


@pytest.mark.parametrize("hot_groups", [None, "grp <=> 1", "true"])
def test_running_aggregates_match_python_reference(
    spark, force_slices, monkeypatch, hot_groups
):
    monkeypatch.setattr(
        ordering, "_in_hot_group", lambda *_: hot_groups and expr(hot_groups)
    )
    rng = Random(3)
    groups = [rng.choice([None, 1, 1, 1, 1, 2, 3, 100 + step]) for step in range(200)]
    values = [
        (group, n, rng.choice([None, *range(-5, 6)])) for n, group in enumerate(groups)
    ]
    expected = []
    for group, step, value in values:
        group_rows = [(s, v) for g, s, v in values if g == group and v is not None]
        preceding = [v for s, v in group_rows if s > step]
        following = [v for s, v in group_rows if s < step]
        group_total = sum(v for _, v in group_rows)
        aggregates = (
            sum(preceding),
            group_total,
            max(preceding, default=None),
            min(following, default=None),
        )
        expected.append((group, step, value, *aggregates))

    value = col("value")
    df = make_df(spark, "grp bigint, step bigint, value bigint", values)
    actual = build_ordered_groups(df, ["grp"], [desc("step")]).with_running(
        a=sum_preceding(value),
        b=sum_over_group(value),
        c=max_preceding(value),
        d=min_following(value),
    )
    assert_rows(actual.rows(), expected)


def test_duplicate_rows_are_distributed_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    configure({"spark.sql.shuffle.partitions": "32"})
    key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(90_000, numPartitions=32).select(
        key.alias("key"), key.alias("time")
    )

    numbered = number_rows_by_group(df, ["key"], ["time"], "number")
    hot_key_stats = numbered.where("key = 0").agg(
        count_distinct("number"), F.max("number")
    )
    assert rows(hot_key_stats) == [(30_000, 30_000)]
    assert largest_task_share(numbered) < 0.2
    assert largest_task_share(number_rows(df, ["key"], "number")) < 0.2


@pytest.mark.parametrize("top_k_rows", [0, 7, 1000])
def test_pages_match_slices_of_sorted_rows(spark, monkeypatch, top_k_rows):
    monkeypatch.setattr(paging, "TOP_K_ROWS", top_k_rows)
    rng = Random(5)
    pairs = [(rng.choice([None, 1, 2]), rng.choice([None, 1, 2])) for _ in range(23)]
    df = make_df(spark, "a bigint, b bigint", pairs).repartition(3)
    paginated = [
        (n // 5 + 1, n % 5 + 1, *pair) for n, pair in enumerate(sorted_pairs(pairs))
    ]

    for pages, resolved_pages in [
        ([1, -1, 5], {1, 5}),
        ([3], {3}),
        ([2, -2], {2, 4}),
        ([6, -6], set()),
    ]:
        expected = [row for row in paginated if row[0] in resolved_pages]
        assert_rows(paging.take_pages(df, [desc("a")], pages, 5), expected)


def test_page_size_zero_returns_all_rows(spark):
    df = spark.range(7)
    assert_rows(
        paging.take_pages(df, ["id"], [1], 0), [(1, n + 1, n) for n in range(7)]
    )
    assert paging.take_pages(df, ["id"], [2], 0).isEmpty()


@pytest.mark.parametrize(("page", "size"), [(0, 5), (1, -1)])
def test_invalid_page_arguments_are_rejected(spark, page, size):
    with pytest.raises(ValueError):
        paging.take_pages(spark.range(1), ["id"], [page], size)
