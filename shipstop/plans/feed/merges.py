"""Incremental merges that keep stored tables up to date without a full extract.

The first run initializes a table in the destination, and later runs to that destination update
it. For the two order tables, only changed rows are written.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from shipstop.functions.columns import is_true, row_hash
from shipstop.functions.statuses import is_cancelled
from shipstop.operators.joins import semi_join, union_with_labels
from shipstop.operators.sizing import prune_history
from shipstop.plans.feed.changes import is_delete, get_latest_changes
from shipstop.plans.lines import JOIN_KEY, get_cancelled_orders, line_keys, shop_lines
from shipstop.schemas import TABLE_SCHEMAS
from shipstop.session import run_concurrently
from shipstop.sinks.destination import Destination
from shipstop.sinks.incremental import KeyedTable
from shipstop.sinks.snapshots import Snapshot, SnapshotTable
from shipstop.sources.tables import Tables
from shipstop.storage import materialize, read_json, write_text

COPIED_COLUMNS = ["increment_id", "created_at", "status", "updated_at"]
ORDER_COLUMNS = ["entity_id", *COPIED_COLUMNS, "store_id"]
CASE_KEY = ["entity_id", "sku"]

_ORDER_SCHEMA = TABLE_SCHEMAS["sales_order_copy"]
_TRACKED_ORDERS_SCHEMA = (
    f"{_ORDER_SCHEMA}, store_id bigint, change_id bigint, deleted boolean"
)
_REFRESHED_COPY_SCHEMA = f"{_ORDER_SCHEMA}, outcome string, refresh_no int"


def to_tracked_orders(orders: DataFrame) -> DataFrame:
    """Convert an order extract to the change-tracking schema used by ``apply_changes``."""
    return orders.select(
        *ORDER_COLUMNS,
        lit(None).cast("bigint").alias("change_id"),
        lit(False).alias("deleted"),
    )


def drop_deleted_orders(tracked_orders: DataFrame) -> DataFrame:
    """Filter out soft-deleted orders and drop the change-tracking columns."""
    return tracked_orders.where(~col("deleted")).select(ORDER_COLUMNS)


def apply_changes(tracked_orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each order's latest change if it is newer than the stored row, setting ``applied``.

    Deleted orders are kept as tombstones, and every row records the ID of its last change.
    The merge is therefore idempotent and independent of how the feed is batched or ordered.
    """
    flagged_changes = changes.withColumns(
        {"deleted": is_delete(), "updated_at": col("changed_at")}
    )
    latest_changes = get_latest_changes(flagged_changes, *COPIED_COLUMNS, "deleted")
    merged = tracked_orders.alias("old").join(
        latest_changes.alias("new"), "entity_id", "full"
    )
    # Nulls sort first inside a struct, so a missing order, timestamp or change ID compares as older.
    old_version, new_version = (
        struct(f"{side}.updated_at", f"{side}.change_id") for side in ("old", "new")
    )
    merged_columns = [
        when(new_version > old_version, col(f"new.{name}"))
        .otherwise(col(f"old.{name}"))
        .alias(name)
        for name in (*COPIED_COLUMNS, "change_id", "deleted")
    ]
    applied = (col("new.change_id").isNotNull() & (new_version > old_version)).alias(
        "applied"
    )
    return merged.select("entity_id", "store_id", *merged_columns, applied)


def filter_changed_since(orders: DataFrame, mark: str | None) -> DataFrame:
    """Return orders that may have changed since the high watermark ``mark``, or all if it is None.

    The watermark is a literal, so the filter is pushed down to the scan or the database. The bound
    is inclusive because more rows may have been updated with that same timestamp.
    """
    watermark = lit(mark).cast("timestamp_ntz")
    updated_at = col("updated_at")
    return orders.where(
        watermark.isNull() | updated_at.isNull() | (updated_at >= watermark)
    )


def upsert_orders(
    order_copy: DataFrame, updates: DataFrame, with_kept: bool
) -> DataFrame:
    """Return ``updates`` with their upsert ``outcome``, plus untouched orders if ``with_kept``."""
    old = order_copy.select("entity_id", struct(*COPIED_COLUMNS).alias("old"))
    new = updates.select("entity_id", struct(*COPIED_COLUMNS).alias("new"))
    outcome = (
        when(col("new").isNull(), "kept")
        .when(col("old").isNull(), "inserted")
        .otherwise("replaced")
    )
    joined = old.join(new, "entity_id", "full" if with_kept else "right")
    merged = joined.withColumn("row", coalesce("new", "old"))
    return merged.select("entity_id", "row.*", outcome.alias("outcome"))


def find_cases(report: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct cancelled order/SKU pairs on the warehouse report, regardless of date."""
    products = (
        shop_lines(get_cancelled_orders(orders), items)
        .select(*CASE_KEY, "order_no")
        .distinct()
    )
    return semi_join(products, line_keys(report), JOIN_KEY)


def merge_cases(ledger: DataFrame, cases: DataFrame) -> DataFrame:
    """Mark each case as new, standing or cleared. A cleared case that reappears is marked new."""
    was_open = is_true(col("old.case_state") != "cleared")
    state = (
        when(col("new.order_no").isNull(), "cleared")
        .when(was_open, "standing")
        .otherwise("new")
    )
    order_no = coalesce("new.order_no", "old.order_no")
    merged = ledger.alias("old").join(cases.alias("new"), CASE_KEY, "full")
    return merged.select(
        *CASE_KEY, order_no.alias("order_no"), state.alias("case_state")
    )


def order_upsert(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored order table and return that table."""
    tables = Tables(spark, data_dir)
    table_path = Destination(spark, destination).path("orders")
    table = KeyedTable(
        spark, table_path, _TRACKED_ORDERS_SCHEMA, ["entity_id"], bucket_by="entity_id"
    )
    if not table.next_batch():
        table.upsert(to_tracked_orders(tables.orders), batch_id=0)
    merged = apply_changes(table.read(touching=tables.changes), tables.changes)
    table.upsert(merged.where("applied"), table.next_batch())
    return drop_deleted_orders(table.read())


def copy_refresh(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Incrementally refresh the local order copy with the orders changed since the last load.

    The new watermark is written after the rows. If a run fails in between, the retry fetches the
    rows again and compares them with the copy as of the previous watermark.
    """
    tables = Tables(spark, data_dir)
    output = Destination(spark, destination)
    table = KeyedTable(
        spark, output.path("order_copy"), _REFRESHED_COPY_SCHEMA, ["entity_id"]
    )
    checkpoint_path = output.path("order_copy", "_mark.json")
    refresh_no = table.next_batch()
    checkpoint = read_json(spark, checkpoint_path)
    checkpoint = checkpoint or {
        "mark": _get_high_watermark(tables.order_copy),
        "batches": 0,
    }
    watermark = checkpoint["mark"]
    completed_batches = checkpoint.get("batches", refresh_no)

    updates = filter_changed_since(tables.orders, watermark)
    order_copy = (
        prune_history(table.read(completed_batches), updates, "entity_id")
        if completed_batches
        else tables.order_copy
    )
    merged = upsert_orders(order_copy, updates, with_kept=not completed_batches)
    written = table.upsert(merged.withColumn("refresh_no", lit(refresh_no)), refresh_no)
    new_checkpoint = {
        "mark": _get_high_watermark(written) or watermark,
        "batches": refresh_no + 1,
    }
    write_text(spark, checkpoint_path, json.dumps(new_checkpoint))

    outcome = when(col("refresh_no") >= completed_batches, col("outcome")).otherwise(
        "kept"
    )
    return table.read().select("entity_id", *COPIED_COLUMNS, outcome.alias("outcome"))


def conflict_ledger_merge(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    merge_id: str | None = None,
) -> DataFrame:
    """Update the ledger of cancelled but open lines, marking cases as new, standing or cleared.

    ``merge_id`` is the idempotency key and defaults to a fingerprint of all four inputs. Repeating
    the latest merge is a no-op, so a retry does not move cases from new to standing.
    """
    tables = Tables(spark, data_dir)
    table = SnapshotTable(
        spark, Destination(spark, destination).path("conflict_ledger")
    )

    def initialize_ledger() -> Snapshot:
        cases = find_cases(tables.report, tables.orders, tables.items)
        return table.commit(cases.withColumn("case_state", lit("new")))

    def find_current_cases() -> DataFrame:
        orders = drop_deleted_orders(
            apply_changes(to_tracked_orders(tables.orders), tables.changes)
        )
        return find_cases(
            tables.report, materialize(orders.where(is_cancelled())), tables.items
        )

    snapshot = table.current()
    merge_id = merge_id or _fingerprint(tables)
    if snapshot and snapshot.notes.get("merge_id") == merge_id:
        return snapshot.rows
    ledger, cases = run_concurrently(
        spark, lambda: snapshot or initialize_ledger(), find_current_cases
    )
    return table.commit(merge_cases(ledger.rows, cases), merge_id=merge_id).rows


def _get_high_watermark(orders: DataFrame) -> str | None:
    return orders.agg(F.max("updated_at").cast("string")).first()[0]


def _fingerprint(tables: Tables) -> str:
    """Compute a checksum of each ledger input, independent of row order."""
    inputs = {
        "report": line_keys(tables.report),
        "orders": tables.orders.select(ORDER_COLUMNS),
        "items": tables.items.select("order_id", "sku"),
        "changes": tables.changes,
    }
    hashes = {
        name: df.select(row_hash(df.columns).alias("hash"))
        for name, df in inputs.items()
    }
    checksums = (
        union_with_labels(hashes, "input")
        .groupBy("input")
        .agg(expr("sum(hash::decimal(28, 0))"))
    )
    return ", ".join(
        f"{name} {checksum}" for name, checksum in sorted(checksums.collect())
    )
