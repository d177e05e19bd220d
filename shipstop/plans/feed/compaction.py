"""Log compaction to limit the growth of the stored change log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from shipstop.operators.joins import union_by_name
from shipstop.plans.feed.changes import CHANGE_ORDER
from shipstop.sinks.destination import Destination
from shipstop.sinks.snapshots import SnapshotTable
from shipstop.sources.tables import Tables

DEFAULT_HORIZON = "2021-07-01 00:00:00"


def compact_changes(changes: DataFrame, horizon: datetime) -> DataFrame:
    """Deduplicate changes at or after ``horizon`` and keep each order's latest change before it.

    If that change is a delete, it is kept as a tombstone so a late-arriving older change cannot
    restore the order. Runs as a single aggregation, with each order's old changes in one group.
    """
    is_recent = col("changed_at") >= lit(horizon.isoformat()).cast("timestamp_ntz")
    payload_columns = [name for name in changes.columns if name not in CHANGE_ORDER]
    grouped = changes.groupBy("entity_id", when(is_recent, col("change_id")))
    latest = grouped.agg(F.max(struct(*CHANGE_ORDER, *payload_columns)).alias("change"))
    return latest.select("change.*").select(changes.columns)


def change_log_compaction(
    spark: SparkSession,
    data_dir: str,
    horizon: str | datetime = DEFAULT_HORIZON,
    destination: str | None = None,
) -> DataFrame:
    """Append the feed to the stored log and compact it, keeping all states from ``horizon`` on.

    The uncompacted log is committed first so that an interrupted compaction loses no changes, and
    is deleted once the compacted log is committed. Snapshots from earlier runs are never deleted.
    """
    horizon = datetime.fromisoformat(str(horizon))
    change_log = SnapshotTable(
        spark, Destination(spark, destination).path("change_log")
    )
    feed = Tables(spark, data_dir).changes
    existing = change_log.current()
    uncompacted = change_log.commit(
        union_by_name([existing.rows, feed]) if existing else feed
    )
    compacted = change_log.commit(
        compact_changes(uncompacted.rows, horizon), horizon=str(horizon)
    )
    change_log.free_own_superseded()
    return compacted.rows
