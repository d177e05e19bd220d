"""Changes missing from the feed. Streaming jobs never see them, so they require a full run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct, try_add, when

from shipstop.functions.columns import or_zero
from shipstop.functions.statuses import is_cancelled
from shipstop.operators.joins import anti_join, lookup
from shipstop.operators.ordering import max_preceding, build_ordered_groups
from shipstop.operators.sizing import span
from shipstop.plans.feed.changes import is_delete
from shipstop.plans.lines import get_cancelled_orders, line_keys
from shipstop.sources.tables import Tables
from shipstop.storage import materialize


def find_log_gaps(changes: DataFrame) -> DataFrame:
    """Return each range of missing log positions, with the timestamps of the adjacent changes.

    Each change is exploded to its own position and the next. A position that receives only one of
    the two is a gap boundary, and only these boundaries are sorted.
    """
    is_own_position = col("step") == 0
    positions = (
        changes.withColumn("step", explode(lit([0, 1])))
        .groupBy(try_add("change_id", "step").alias("position"))
        .agg(
            F.max(when(~is_own_position, col("changed_at"))).alias("made_after"),
            F.max(when(is_own_position, col("changed_at"))).alias("made_before"),
        )
    )
    opens_gap = col("made_before").isNull()
    closes_gap = col("made_after").isNull()
    boundaries = materialize(
        positions.where(opens_gap | closes_gap).withColumn("log", lit(0))
    )
    ordered_boundaries = build_ordered_groups(
        boundaries, ["log"], ["position"]
    ).with_running(start=max_preceding(struct("position", "made_after")))
    first_missing = col("start.position")
    next_present = col("position")
    return (
        ordered_boundaries.where(closes_gap & first_missing.isNotNull())
        .rows()
        .select(
            first_missing.alias("first_missing"),
            (next_present - 1).alias("last_missing"),
            (next_present - first_missing).alias("missing_changes"),
            "start.made_after",
            "made_before",
        )
    )


def find_missed_cancellations(
    orders: DataFrame, changes: DataFrame, report: DataFrame
) -> DataFrame:
    """Return cancelled orders last updated in the feed's time range with no cancellation event."""
    expected = get_cancelled_orders(orders).where(
        col("updated_at").between(*span(changes, "changed_at"))
    )
    missed = anti_join(
        expected, changes.where(is_cancelled() & ~is_delete()), ["entity_id"]
    )
    line_counts = line_keys(report).groupBy("order_no").count()
    return lookup(missed, line_counts, ["order_no"]).select(
        "entity_id",
        "order_no",
        "status",
        "updated_at",
        or_zero("count").alias("open_rows"),
    )


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing ranges of the change log so that they can be replayed."""
    return find_log_gaps(Tables(spark, data_dir).changes)


def missed_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cancellations missing from the feed and count the open lines that raised no alert."""
    tables = Tables(spark, data_dir)
    return find_missed_cancellations(tables.orders, tables.changes, tables.report)
