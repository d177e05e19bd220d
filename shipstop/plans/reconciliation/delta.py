"""Rerun a window and report the changes since its previously published result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from shipstop import schemas
from shipstop.date_window import DEFAULT_WINDOW, DateWindow
from shipstop.operators.joins import union_with_labels
from shipstop.plans.lines import CONFLICT_COLUMNS, DEFAULT_RULES, SelectionRules
from shipstop.plans.reconciliation.job import validate_and_find_conflicts
from shipstop.sinks.destination import Destination
from shipstop.sources.tables import Tables
from shipstop.storage import materialize


def compare_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the conflicts whose row count differs between two results, with both counts."""
    return (
        union_with_labels({False: before, True: after}, "is_after")
        .groupBy(CONFLICT_COLUMNS)
        .agg(
            count_if(~col("is_after")).alias("rows_before"),
            count_if("is_after").alias("rows_after"),
        )
        .where("rows_before != rows_after")
    )


def reconcile_delta(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = DEFAULT_WINDOW,
    destination: str | None = None,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Republish a window along with a diff against its previous result.

    If there is no completed previous result, every conflict is new. The diff is published first,
    so a failure between the two writes may report a conflict as new twice but never omits one.
    """
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    after = materialize(
        validate_and_find_conflicts(
            tables.report, tables.orders, tables.items, window, output, rules
        )
    )
    before = after.limit(0)
    if output.summary(window.csv_name):
        before = output.reopen(schemas.CONFLICTS_SCHEMA, window.csv_name)
    changes = compare_results(before, after)
    changes_name = f"Changes to {window.csv_name}"
    output.publish(changes, changes_name)
    output.publish(after, window.csv_name)
    return output.reopen(changes.schema, changes_name)
