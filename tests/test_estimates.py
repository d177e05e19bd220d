"""Check approximate aggregates, Bloom filters and samples against exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from math import ceil
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from shipstop import jobs
from shipstop.definitions import with_shared_views
from shipstop.plans.estimates import lead_times, sketches
from shipstop.plans.estimates.sampling import sample_by_store
from shipstop.plans.estimates.screen import apply_bloom_filter
from shipstop.plans.estimates.sketches import estimate_heavy_hitter_skus
from shipstop.sinks.snapshots import SnapshotTable
from shipstop.sources.tables import Tables
from tests.datasets import at, write_tables
from tests.support import assert_rows, rows, run_sql


@pytest.fixture(params=["large_sample_dir", "messy_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, query) -> list[tuple]:
    return rows(run_sql(data_dir, with_shared_views(query)))


def test_window_sizes_are_within_five_percent(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        """SELECT window_start, window_end,
                  count(requested_ts), count(DISTINCT order_no), count(DISTINCT sku)
           FROM windows LEFT JOIN typed_lines ON requested_date BETWEEN window_start AND window_end
           GROUP BY ALL ORDER BY ALL""",
    )
    actual = sorted(rows(jobs.approx_window_sizes(spark, data_dir)))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for estimate, exact in zip(actual, expected):
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05)


def test_lead_time_percentiles_are_within_rank_tolerance(spark, data_dir):
    assert_lead_percentiles(spark, data_dir)


def test_lead_times_are_unaffected_by_orders_from_other_stores(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    order_no = tables.report.dropna().first().sales_order_no
    extra_orders = tables.orders.withColumns(
        {"increment_id": lit(order_no), "store_id": lit(-1)}
    )
    result = lead_times.estimate_lead_times(
        tables.report, tables.orders.union(extra_orders)
    )
    assert_rows(
        result.where("store_id != -1"), rows(jobs.approx_lead_times(spark, sample_dir))
    )


def test_lead_time_percentiles_stay_accurate_with_skewed_join_key(spark, tmp_path):
    rng = Random(19)

    def generate_skewed_rows(count):
        for row_id in range(count):
            seconds = int(rng.expovariate(1e-6))
            yield row_id, str(row_id if row_id % 3 else 0), at(
                "2021-01-01"
            ) + timedelta(seconds=seconds)

    tables = {
        "open_report": [
            (order_no, timestamp.strftime("'%d/%m/%Y %H:%M:%S'"), None, "A")
            for _, order_no, timestamp in generate_skewed_rows(2_100)
        ],
        "sales_order": [
            (row_id, order_no, timestamp, None, None, row_id % 2, None)
            for row_id, order_no, timestamp in generate_skewed_rows(3_000)
        ],
    }
    assert_lead_percentiles(spark, write_tables(tmp_path, tables))


def assert_lead_percentiles(spark, data_dir) -> None:
    exact_leads = dict(
        query_exact_rows(
            data_dir,
            """SELECT store_id, list_sort(list(date_sub('second', created_at, requested_ts)))
               FROM typed_lines JOIN shop_orders USING (order_no)
               WHERE requested_ts IS NOT NULL AND created_at IS NOT NULL AND store_id IS NOT NULL
               GROUP BY store_id""",
        )
    )
    actual = rows(jobs.approx_lead_times(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (store, len(leads)) for store, leads in exact_leads.items()
    }
    for store, pair_count, *percentiles in actual:
        assert percentiles == sorted(percentiles)
        for quantile, lead in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(exact_leads[store], lead) + 1
            max_rank = bisect_right(exact_leads[store], lead)
            tolerance = 0.005 * pair_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * pair_count
                <= max_rank + tolerance
            )


def assert_heavy_hitters(actual: list[tuple], counts: dict) -> None:
    total = sum(counts.values())
    assert {sku for sku, n in counts.items() if n >= 0.005 * total} <= {
        row[0] for row in actual
    }
    for sku, estimate, total_rows in actual:
        assert total_rows == total and counts[sku] >= 0.004 * total
        assert abs(estimate - counts[sku]) <= 0.001 * total


def test_finds_all_heavy_hitter_skus(spark, data_dir):
    query = "SELECT sku, count(*) FROM shop_lines WHERE is_cancelled AND sku NOTNULL GROUP BY sku"
    actual = rows(jobs.approx_heavy_skus(spark, data_dir))
    assert_heavy_hitters(actual, dict(query_exact_rows(data_dir, query)))


@pytest.mark.parametrize("per_merge", [3, sketches.SKETCHES_PER_MERGE])
def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, monkeypatch, per_merge
):
    monkeypatch.setattr(sketches, "SKETCHES_PER_MERGE", per_merge)
    bucket = col("id") % 10_000
    sku = (
        when(bucket < 50, "just in")
        .when(bucket < 89, "just out")
        .when(bucket < 3_400, "hot")
    )
    lines = spark.range(400_000).select(
        sku.otherwise(col("id").cast("string")).alias("sku")
    )
    assert_heavy_hitters(
        rows(estimate_heavy_hitter_skus(lines)),
        dict(rows(lines.groupBy("sku").count())),
    )


def test_saved_bloom_filter_has_no_false_negatives_or_raw_keys(
    spark, data_dir, tmp_path
):
    exact_rows = query_exact_rows(
        data_dir,
        """SELECT order_no, sku, count(*),
                  EXISTS (FROM shop_lines s
                          WHERE is_cancelled AND s.order_no = l.order_no AND s.sku = l.sku)
           FROM typed_lines l WHERE order_no NOTNULL AND sku NOTNULL GROUP BY order_no, sku""",
    )
    cancelled = {row[:3] for row in exact_rows if row[3]}
    not_cancelled = {row[:3] for row in exact_rows if not row[3]}
    flagged = rows(jobs.cancelled_key_screen(spark, data_dir, str(tmp_path)))
    assert cancelled <= set(flagged) <= cancelled | not_cancelled
    assert len(flagged) - len(cancelled) <= 0.01 * len(not_cancelled) + 5

    filter_dir = str(tmp_path / "cancelled_key_screen")
    assert {
        dtype for _, dtype in SnapshotTable(spark, filter_dir).require().rows.dtypes
    } == {"bigint"}
    assert_rows(apply_bloom_filter(Tables(spark, data_dir).report, filter_dir), flagged)


def test_audit_sample_selects_five_percent_per_store(spark, data_dir):
    query = "SELECT DISTINCT entity_id, store_id, order_no FROM conflict_pairs"
    population = query_exact_rows(data_dir, query)
    store_counts = Counter(store for _, store, _ in population)
    sample = rows(jobs.audit_sample(spark, data_dir))

    assert len(set(sample)) == len(sample)
    assert set(sample) <= {(*order, store_counts[order[1]]) for order in population}
    assert Counter(row[1] for row in sample) == {
        store: ceil(n / 20) for store, n in store_counts.items()
    }


def test_sample_is_uniform_and_independent_of_row_order(spark):
    orders = spark.range(20_000).select(
        col("id").alias("entity_id"), lit(1).alias("store_id")
    )
    sample = rows(sample_by_store(orders, one_in=20, seed=0))

    assert 450 <= sum(entity_id < 10_000 for entity_id, *_ in sample) <= 550
    assert_rows(sample_by_store(orders.repartition(5), one_in=20, seed=0), sample)
    assert set(rows(sample_by_store(orders, one_in=20, seed=1))) != set(sample)
