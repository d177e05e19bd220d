"""Snapshot history of the warehouse report across consecutive pulls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from shipstop.functions.statuses import is_cancelled
from shipstop.operators.csv_records import get_valid_records
from shipstop.operators.joins import lookup, union_by_name
from shipstop.operators.ordering import (
    max_preceding,
    min_following,
    build_ordered_groups,
    sum_preceding,
)
from shipstop.plans.feed.changes import is_delete
from shipstop.plans.lines import JOIN_KEY, with_order_no
from shipstop.sources.responses import PULL_KEY, get_complete_pulls, parse_page_records
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

_SITE_KEY = ["site_id", *JOIN_KEY]


def diff_pull_counts(responses: DataFrame, pulls: DataFrame) -> DataFrame:
    """Return one row per pull and key whose row count differs from the site's previous pull.

    A site's first pull is compared with an empty snapshot. Each record is counted as
    ``rows_after`` in its own pull and as ``rows_before`` in the next, so payloads are parsed only
    once. The output also includes the per-site ``pull_no`` and ``previous_pulled_at``.
    """
    timeline = build_ordered_groups(pulls, ["site_id"], ["pulled_at"]).with_running(
        number=sum_preceding(lit(1)),
        earlier=max_preceding(col("pulled_at")),
        later=min_following(col("pulled_at")),
    )
    is_current_pull = col("step") == 0
    pulled_at = when(is_current_pull, col("pulled_at")).otherwise(col("later"))
    previous_pulled_at = when(is_current_pull, col("earlier")).otherwise(
        col("pulled_at")
    )
    return (
        _get_keyed_records(responses, timeline.rows())
        .withColumn("step", explode(lit([0, 1])))
        .where(pulled_at.isNotNull())
        .groupBy(
            *_SITE_KEY,
            pulled_at.alias("pulled_at"),
            previous_pulled_at.alias("previous_pulled_at"),
            (col("number") + col("step")).alias("pull_no"),
        )
        .agg(
            count_if(~is_current_pull).alias("rows_before"),
            count_if(is_current_pull).alias("rows_after"),
        )
        .where("rows_before != rows_after")
        .dropna(subset=JOIN_KEY)
    )


def classify_count_changes(changes: DataFrame) -> DataFrame:
    """Label ``diff_pull_counts`` rows as appeared, gone or changed, skipping first pulls."""
    movement = (
        when(col("rows_before") == 0, "appeared")
        .when(col("rows_after") == 0, "gone")
        .otherwise("changed")
    )
    return changes.dropna(subset="previous_pulled_at").select(
        *PULL_KEY,
        *JOIN_KEY,
        "previous_pulled_at",
        "rows_before",
        "rows_after",
        movement.alias("movement"),
    )


def build_presence_intervals(changes: DataFrame, pulls: DataFrame) -> DataFrame:
    """Build the intervals of consecutive complete ``pulls`` in which each key is present.

    ``changes`` is the output of ``diff_pull_counts``. An interval starts when a key appears and
    ends when it next disappears, or at the site's last pull.
    """
    is_removed = col("rows_after") == 0
    boundaries = materialize(changes.where(is_removed | (col("rows_before") == 0)))
    removal = when(is_removed, struct("pull_no", "pulled_at", "previous_pulled_at"))
    timeline = build_ordered_groups(boundaries, _SITE_KEY, ["pull_no"]).with_running(
        end=min_following(removal)
    )
    site_stats = pulls.groupBy("site_id").agg(
        count("*").alias("site_pulls"), F.max("pulled_at").alias("last_pull")
    )
    return lookup(timeline.where(~is_removed).rows(), site_stats, ["site_id"]).select(
        *_SITE_KEY,
        col("pulled_at").alias("first_seen"),
        coalesce("end.previous_pulled_at", "last_pull").alias("last_seen"),
        (coalesce("end.pull_no", "site_pulls") - col("pull_no")).alias("pulls"),
        col("end.pulled_at").alias("gone_at"),
    )


def find_cancelled_as_of_pull(responses: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders in each pull whose latest status as of the pull time was cancelled.

    The as-of join unions pulls and changes into one timeline per order number and forward-fills
    the latest change, which avoids joining each pull to every earlier change.
    """
    pull_events = (
        _get_keyed_records(responses)
        .groupBy("site_id", col("pulled_at").alias("at"), "order_no")
        .agg(count("*").alias("open_rows"))
    )
    change_events = with_order_no(changes.where(~is_delete())).select(
        "order_no",
        col("changed_at").alias("at"),
        struct("changed_at", "change_id", "status").alias("change"),
    )
    events = union_by_name([materialize(pull_events), change_events]).dropna(
        subset="order_no"
    )
    # Changes have a null site_id and nulls sort first, so a pull includes same-timestamp changes.
    timeline = build_ordered_groups(events, ["order_no"], ["at", "site_id"])
    forward_filled = timeline.with_running(latest=max_preceding(col("change"))).rows()
    return forward_filled.where(
        col("open_rows").isNotNull() & is_cancelled("latest.status")
    ).select(
        "site_id",
        col("at").alias("pulled_at"),
        "order_no",
        "open_rows",
        "latest.change_id",
        "latest.status",
        "latest.changed_at",
    )


def pull_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse lines added, removed or changed between consecutive pulls."""
    responses = Tables(spark, data_dir).responses
    return classify_count_changes(
        diff_pull_counts(responses, materialize(get_complete_pulls(responses)))
    )


def open_line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which each line was open, including lines that reappeared."""
    responses = Tables(spark, data_dir).responses
    pulls = materialize(get_complete_pulls(responses))
    return build_presence_intervals(diff_pull_counts(responses, pulls), pulls)


def reconcile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile every stored pull against each order's status as of the pull time."""
    tables = Tables(spark, data_dir)
    return find_cancelled_as_of_pull(tables.responses, tables.changes)


def _get_keyed_records(
    responses: DataFrame, pulls: DataFrame | None = None
) -> DataFrame:
    records = get_valid_records(parse_page_records(responses, pulls))
    return records.withColumnsRenamed(
        {"sales_order_no": "order_no", "item_code": "sku"}
    )
