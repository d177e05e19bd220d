"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id, when, xxhash64

from shipstop import jobs
from shipstop.date_window import DEFAULT_WINDOW
from shipstop.operators import bloom, edit_distance, joins, sizing
from shipstop.plans import lines
from shipstop.plans.analytics.cancellations import find_spikes
from shipstop.plans.lines import conflicts
from shipstop.sinks.destination import Destination
from shipstop.sources.tables import Tables
from tests.support import assert_rows, executed_plan, make_df, physical_plan, rows


@pytest.fixture
def as_if_large(configure):
    """Simulate large inputs by disabling auto-broadcast and lowering AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )


def test_reconciliation_pushes_down_filters_and_avoids_python_udfs(
    spark, sample_dir, configure, monkeypatch
):
    monkeypatch.setattr(lines, "materialize", lambda df: df)
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tables = Tables(spark, sample_dir)
    plan = executed_plan(
        conflicts(tables.report, tables.orders, tables.items, DEFAULT_WINDOW)
    )

    pushed_filters = " ".join(re.findall(r"PushedFilters: (.*), ReadSchema", plan))
    assert "In(status, [canceled,closed])" in pushed_filters
    assert (
        "GreaterThanOrEqual(created_at" in pushed_filters
        and "LessThan(created_at" in pushed_filters
    )
    assert "updated_at" not in plan
    assert plan.count("regexp_replace") == 1
    assert plan.count("Exchange hashpartitioning") == 4
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    ("memory", "broadcast", "shuffles_children"),
    [(100_000, ["Inner"], False), (5_000, ["LeftSemi"], True), (100, [], True)],
    ids=["parents fit", "bitmap fits", "nothing fits"],
)
def test_broadcasts_only_when_measured_size_is_within_limit(
    spark, force_measuring, monkeypatch, memory, broadcast, shuffles_children
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", memory)
    parents = [(key, f"parent {key}") for key in [None, *range(-700, 700, 7)]]
    children = [(key, copy) for key in [None, *range(-1000, 1000)] for copy in range(2)]
    joined = joins.ChildJoin(
        make_df(spark, "key bigint, name string", parents),
        make_df(spark, "key bigint, copy bigint", children),
        "key",
    ).inner()

    plan = executed_plan(joined)
    assert re.findall(r"BroadcastHashJoin .*?\], (\w+), Build", plan) == broadcast
    assert bool(re.search("ShuffledHashJoin|SortMergeJoin", plan)) == shuffles_children
    assert_rows(
        joined, [(*parent, copy) for parent in parents[1:] for copy in range(2)]
    )


@pytest.mark.parametrize("hot_children", [0, 40_000], ids=["plain", "salted"])
def test_child_join_adds_partitions_to_bound_task_size(
    spark, configure, monkeypatch, hot_children
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(sizing, "TASK_ROWS", 20_000, raising=False)
    children = spark.range(-hot_children, 400_000).selectExpr(
        "greatest(id, 0) div 4 AS key"
    )
    joined = joins.ChildJoin(spark.range(100_000).toDF("key"), children, "key").inner()

    partition_sizes = [
        count for _, count in rows(joined.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 400_000 + hot_children
    assert max(partition_sizes) < 50_000


def test_spike_detection_scales_partitions_with_item_count(
    spark, configure, monkeypatch
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "2",
        }
    )
    monkeypatch.setattr(sizing, "TASK_ROWS", 20, raising=False)
    sku_count = spark.sparkContext.defaultParallelism + 5
    orders = spark.range(10).selectExpr(
        "id entity_id",
        "IF(id < 5, TIMESTAMP_NTZ '2021-3-1', TIMESTAMP_NTZ '2021-3-8') created_at",
        "IF(id < 5, 'complete', 'closed') status",
    )
    items = spark.range(20 * sku_count).selectExpr(
        "id % 10 order_id", "id div 20 sku", "1 qty_ordered"
    )

    spikes = find_spikes(orders, items)
    shuffles = re.findall(
        r"Exchange hashpartitioning\((\w+)#\w+, (\d+)\)", executed_plan(spikes)
    )
    assert set(shuffles) == {("entity_id", str(sku_count)), ("sku", str(sku_count))}
    assert_rows(
        spikes.drop("week_start"), [(str(sku), 5, 5, 5, 0) for sku in range(sku_count)]
    )


@pytest.mark.parametrize(
    ("memory", "others"),
    [(100_000, 400), (8_000, 2_500), (4_000, 12_000), (100, 0)],
    ids=["roomy", "crowded", "very crowded", "no filter fits"],
)
def test_bloom_prefilter_has_no_false_negatives_at_any_broadcast_limit(
    spark, monkeypatch, memory, others
):
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", memory)
    df = make_df(spark, "key bigint", [(key,) for key in [None, *range(20_000)] * 2])
    lookup_keys = [(key,) for key in range(0, 20_000, 20)] * 2
    actual = rows(
        bloom.bloom_prefilter(
            df, make_df(spark, "key int", [(None,), *lookup_keys]), ["key"]
        )
    )

    assert (None,) not in actual
    assert sorted(row for row in actual if row[0] % 20 == 0) == sorted(lookup_keys)
    assert len(actual) <= len(lookup_keys) + others


@pytest.mark.parametrize(
    "search",
    [
        lambda probes, targets: edit_distance.fuzzy_join_by_signature(
            probes, targets, [], 1
        ),
        lambda probes, targets: edit_distance.prefilter_targets(probes, targets, 1),
    ],
    ids=["pairs", "possibly close"],
)
def test_unmatched_target_signatures_are_not_shuffled(spark, force_measuring, search):
    targets = spark.range(5_000).selectExpr("substr(md5(string(id)), 1, 12) AS target")
    probes = spark.range(10).selectExpr("substr(md5(string(id)), 1, 11) AS probe")
    matches = search(probes, targets).select("target")

    assert sorted(matches.collect()) == sorted(targets.limit(10).collect())
    plan = spark._jvm.PythonSQLUtils.explainString(
        matches._jdf.queryExecution(), "formatted"
    )
    shuffle_row_counts = re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    assert 10 <= sum(map(float, shuffle_row_counts)) < 5_000


def test_order_id_range_is_pushed_down_to_items_scan(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = executed_plan(jobs.key_balance(spark, sample_dir))
    assert "GreaterThanOrEqual(order_id" in plan and "LessThanOrEqual(order_id" in plan


@pytest.mark.parametrize("name", ["pull_audit", "page_overlap", "pull_diff"])
def test_payloads_are_read_once(spark, sample_dir, name):
    assert (
        executed_plan(getattr(jobs, name)(spark, sample_dir)).count("detail:string")
        == 1
    )


@pytest.mark.parametrize(
    "join",
    [
        lambda skewed, uniform: joins.semi_join(skewed, uniform, ["key"]),
        lambda skewed, uniform: joins.anti_join(skewed, uniform, ["key"]),
        lambda skewed, uniform: joins.flag_matches(skewed, uniform, ["key"], "found"),
        lambda skewed, uniform: joins.lookup(
            skewed, uniform.groupBy("key").count(), ["key"]
        ),
        lambda skewed, uniform: joins.ChildJoin(uniform, skewed, "key").left(),
        lambda skewed, uniform: skewed.join(uniform, "key")
        .groupBy("key")
        .agg(F.max("payload")),
    ],
    ids=["keep", "drop", "flag", "lookup", "left join", "join then group"],
)
def test_aqe_splits_skewed_partitions_without_salting(
    spark, as_if_large, monkeypatch, join
):
    monkeypatch.setattr(joins, "find_hot_keys", lambda *_: None)
    key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    skewed = spark.range(90_000, numPartitions=8).select(
        key, xxhash64("id").alias("payload")
    )
    uniform = spark.range(0, 90_000, 2, numPartitions=4).toDF("key")
    assert "skew=true" in executed_plan(join(skewed, uniform))


def test_optimizer_preserves_sort_for_deterministic_salting(spark, force_salting):
    skewed = spark.range(100).select((col("id") % 2).alias("key"), "id")
    joined = joins.salted_join(skewed, skewed.select("key"), ["key"])
    plan = executed_plan(joined.groupBy("key").count())
    assert re.search(r"monotonically_increasing_id.*\n.* Sort \[CASE", plan)


@pytest.mark.parametrize(
    "broadcasts", ["10m", "-1"], ids=["broadcasts", "no broadcasts"]
)
@pytest.mark.parametrize(
    ("hot_keys", "m", "n"),
    [
        (1, 6_000, 6_000),
        (1, 300_000, 100),
        (100, 400, 400),
        (1, 200_000, 1),
        (1, 1, 200_000),
    ],
)
def test_output_partition_skew_factor_is_below_three(
    spark, configure, broadcasts, hot_keys, m, n
):
    configure({"spark.sql.shuffle.partitions": "32"})
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcasts})

    def make_order_ids(copies):
        order_id = when(col("id") < 0, floor(col("id") / copies)).otherwise(col("id"))
        return spark.range(-hot_keys * copies, 20_000, numPartitions=4).select(
            order_id.alias("id")
        )

    report = make_order_ids(m).select(
        col("id").alias("sales_order_no"),
        lit("'1/3/2021 0:0:0'").alias("requested_delivery_date"),
        lit("Mug").alias("item_name"),
        lit("A").alias("item_code"),
    )
    orders = make_order_ids(1).selectExpr(
        "id entity_id",
        "id increment_id",
        "TIMESTAMP_NTZ '2021-3-1' created_at",
        "'closed' status",
    )
    items = make_order_ids(n).selectExpr("id order_id", "'A' sku", "1 qty_ordered")

    result = conflicts(report, orders, items, DEFAULT_WINDOW)
    partition_sizes = [
        count for _, count in rows(result.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == hot_keys * m * n + 20_000
    assert max(partition_sizes) < 3 * sum(partition_sizes) / 32


@pytest.mark.parametrize("name", ["refund_worklist", "stale_windows"])
def test_items_are_read_once(spark, sample_dir, monkeypatch, name):
    monkeypatch.setattr(
        Destination, "publish", lambda self, df, _: plans.append(executed_plan(df))
    )
    monkeypatch.setattr(Destination, "reopen", lambda *_: spark.range(0))
    plans = []
    plans.append(executed_plan(getattr(jobs, name)(spark, sample_dir)))
    assert " ".join(plans).count("ReadSchema: struct<order_id") == 1


def test_stale_windows_aggregates_by_date_pair_before_range_join(
    spark, sample_dir, as_if_large
):
    plan = executed_plan(jobs.stale_windows(spark, sample_dir))
    assert re.search(r"Exchange hashpartitioning\(.*first_day.*\n.*HashAggregate", plan)


def test_payloads_are_parsed_once_for_rows_and_quarantine(spark, sample_dir):
    assert "detail:string" not in physical_plan(jobs.payload_rows(spark, sample_dir))
