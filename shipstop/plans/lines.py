"""Build the warehouse and shop sides of a reconciliation and find the conflicts between them.

A *conflict* pairs a line that the warehouse still lists as open with an item of an order that
the shop has cancelled or closed. Join keys must match exactly, nulls never match, and nothing is
deduplicated: m lines and n items with the same key produce m * n conflicts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shipstop.date_window import DateWindow
from shipstop.functions.columns import evaluate_once, named, or_zero
from shipstop.functions.dates import parse_due_time
from shipstop.functions.keys import cast_key_to_string, whole_quantity
from shipstop.functions.statuses import CANCELLED_STATUSES, has_status
from shipstop.operators.joins import ChildJoin, salted_join
from shipstop.schemas import REPORT_FIELDS
from shipstop.session import run_concurrently
from shipstop.storage import materialize

JOIN_KEY = ["order_no", "sku"]
LINE_COLUMNS = ["order_no", "requested_ts", "item_name", "sku", "requested_date"]
CONFLICT_COLUMNS = [*LINE_COLUMNS, "item_qty_refunded"]


@dataclass(frozen=True)
class SelectionRules:
    """Rules for filtering lines and orders by date window and status.

    By default, warehouse lines are cut off at midnight at the start of the end day, and shop
    orders must be created within the window. ``whole_end_day`` and ``created_from`` widen these
    ranges. ``lenient_status`` ignores case and trailing spaces when comparing statuses.
    """

    statuses: tuple[str, ...] = CANCELLED_STATUSES
    lenient_status: bool = False
    whole_end_day: bool = False
    created_from: date | None = None

    def selects_order(self, window: DateWindow | None) -> Column:
        """Return a predicate on order status and, if a window is given, on creation date."""
        status_matches = has_status(col("status"), self.statuses, self.lenient_status)
        if window is None:
            return status_matches
        creation_window = replace(window, start=self.created_from or window.start)
        return status_matches & creation_window.holds_day(col("created_at"))

    def selects_line(self, window: DateWindow) -> Column:
        """Return a predicate for typed lines that are due in the window."""
        in_window = window.holds_day if self.whole_end_day else window.holds_time
        return in_window(col("requested_ts"))


DEFAULT_RULES = SelectionRules()


def line_keys(report: DataFrame) -> DataFrame:
    """Select the join key of every report row, for jobs that do not need the due time."""
    return report.select(
        cast_key_to_string(report, "sales_order_no").alias("order_no"),
        cast_key_to_string(report, "item_code").alias("sku"),
    )


def typed_lines(report: DataFrame) -> DataFrame:
    """Parse the report into ``LINE_COLUMNS``, after any extra columns. Invalid due times are null."""
    lines = report.select(
        *[named(name) for name in report.columns if name not in REPORT_FIELDS],
        cast_key_to_string(report, "sales_order_no").alias("order_no"),
        evaluate_once(parse_due_time(col("requested_delivery_date"))).alias(
            "requested_ts"
        ),
        "item_name",
        cast_key_to_string(report, "item_code").alias("sku"),
    )
    return lines.withColumn("requested_date", col("requested_ts").cast("date"))


def get_dated_lines(report: DataFrame) -> DataFrame:
    """Return the ``typed_lines`` that have a valid due time."""
    return typed_lines(report).where(col("requested_ts").isNotNull())


def unreadable_times(report: DataFrame) -> DataFrame:
    """Return raw report rows with a missing or unparseable due time, which match no window."""
    return report.where(parse_due_time(col("requested_delivery_date")).isNull())


def get_due_lines(
    report: DataFrame, window: DateWindow, rules: SelectionRules = DEFAULT_RULES
) -> DataFrame:
    """Return the warehouse side: the ``typed_lines`` that are due in the window."""
    return typed_lines(report).where(rules.selects_line(window))


def with_order_no(orders: DataFrame) -> DataFrame:
    """Replace ``increment_id`` with ``order_no``, the string order number used by the warehouse."""
    return orders.withColumn(
        "order_no", cast_key_to_string(orders, "increment_id")
    ).drop("increment_id")


def get_cancelled_orders(
    orders: DataFrame,
    window: DateWindow | None = None,
    rules: SelectionRules = DEFAULT_RULES,
) -> DataFrame:
    """Return cancelled or closed orders with ``order_no``, optionally filtered by creation date."""
    return with_order_no(orders.where(rules.selects_order(window)))


def cast_items(items: DataFrame) -> DataFrame:
    """Cast the item columns and key each item by its order's ``entity_id``.

    ``item_qty_refunded`` is what a refund would cover: the quantity ordered, in whole units.
    """
    return items.select(
        col("order_id").alias("entity_id"),
        cast_key_to_string(items, "sku").alias("sku"),
        "qty_ordered",
        whole_quantity(col("qty_ordered")).alias("item_qty_refunded"),
    )


def join_items(orders: DataFrame, items: DataFrame) -> ChildJoin:
    """Build the join between ``orders`` and their items, as returned by ``cast_items``."""
    return ChildJoin(orders, cast_items(items), "entity_id")


def shop_lines(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the shop side: ``orders`` inner-joined to the output of ``cast_items``."""
    return join_items(orders, items).inner()


def aggregate_product_totals(
    orders: DataFrame, items: DataFrame, *keep: str
) -> DataFrame:
    """Aggregate ``item_rows`` and ``qty`` per order and SKU, retaining the order columns ``keep``."""
    return (
        shop_lines(orders, items)
        .groupBy("entity_id", *JOIN_KEY, *keep)
        .agg(
            count("*").alias("item_rows"),
            or_zero(F.sum("item_qty_refunded")).alias("qty"),
        )
    )


def match_lines(
    lines: DataFrame, orders: DataFrame, items: DataFrame, *keep: str
) -> DataFrame:
    """Join warehouse ``lines`` to the items of ``orders``.

    Each row has the line, the item quantity and the order columns ``keep``. Each table is read
    once: both sides are materialized, counted per key and joined with their hot keys salted.
    """
    shop_columns = ["item_qty_refunded", *keep]
    projected_orders = orders.select("entity_id", "order_no", *keep)
    join_inputs = run_concurrently(
        lines.sparkSession,
        lambda: materialize(lines),
        lambda: materialize(
            shop_lines(projected_orders, items).select(*JOIN_KEY, *shop_columns)
        ),
    )
    return salted_join(*join_inputs, JOIN_KEY).select(
        *map(named, lines.columns), *shop_columns
    )


def conflicts(
    report: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    window: DateWindow,
    rules: SelectionRules = DEFAULT_RULES,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Return the conflicts in a date window.

    The result has any extra report columns, then ``CONFLICT_COLUMNS`` and the order columns ``keep``.
    """
    lines = get_due_lines(report, window, rules)
    return match_lines(lines, get_cancelled_orders(orders, window, rules), items, *keep)
