"""A compact Bloom filter of cancelled keys that a warehouse can apply without the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shipstop.operators.bloom import BloomFilter
from shipstop.plans.lines import JOIN_KEY, get_cancelled_orders, line_keys, shop_lines
from shipstop.sinks.destination import Destination
from shipstop.sinks.snapshots import SnapshotTable
from shipstop.sources.tables import Tables


def save_bloom_filter(orders: DataFrame, items: DataFrame, path: str) -> None:
    """Save a Bloom filter of cancelled keys. It stores only hash bits, no order numbers or SKUs."""
    cancelled_keys = shop_lines(get_cancelled_orders(orders), items).dropna(
        subset=JOIN_KEY
    )
    bloom_filter = BloomFilter.build(cancelled_keys, JOIN_KEY)
    SnapshotTable(orders.sparkSession, path).commit(
        bloom_filter.words, length=bloom_filter.length
    )


def apply_bloom_filter(report: DataFrame, path: str) -> DataFrame:
    """Return report keys matching the saved filter: all cancelled keys, plus false positives."""
    snapshot = SnapshotTable(report.sparkSession, path).require()
    key_counts = (
        line_keys(report).dropna().groupBy(JOIN_KEY).agg(count("*").alias("open_rows"))
    )
    return BloomFilter(snapshot.rows, snapshot.notes["length"]).passing(
        key_counts, JOIN_KEY
    )


def cancelled_key_screen(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Save a Bloom filter of cancelled keys and apply it to the report, with no false negatives."""
    tables = Tables(spark, data_dir)
    path = Destination(spark, destination).path("cancelled_key_screen")
    save_bloom_filter(tables.orders, tables.items, path)
    return apply_bloom_filter(tables.report, path)
