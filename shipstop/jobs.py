"""Registry of all jobs. Each is called as ``job(spark, data_dir)`` and returns a DataFrame."""

from shipstop.plans.analytics.backlog import (
    backlog_ageing,
    item_catalog,
    stock_reallocation,
)
from shipstop.plans.analytics.cancellations import (
    cancellation_cohorts,
    sku_cancellation_spikes,
)
from shipstop.plans.analytics.conflicts import (
    conflict_rollup,
    daily_conflict_trend,
    top_conflict_skus,
)
from shipstop.plans.diagnostics.coverage import open_line_outcomes, schedule_blind_spots
from shipstop.plans.diagnostics.keys import (
    key_balance,
    unknown_orders,
    unsent_order_lines,
)
from shipstop.plans.diagnostics.spelling import near_miss_keys, sku_typo_candidates
from shipstop.plans.diagnostics.staleness import stale_windows
from shipstop.plans.estimates.lead_times import approx_lead_times
from shipstop.plans.estimates.sampling import audit_sample
from shipstop.plans.estimates.screen import cancelled_key_screen
from shipstop.plans.estimates.sketches import approx_heavy_skus, approx_window_sizes
from shipstop.plans.feed.changes import (
    feed_lateness,
    order_status_history,
    status_transitions,
)
from shipstop.plans.feed.compaction import change_log_compaction
from shipstop.plans.feed.losses import feed_gaps, missed_cancellations
from shipstop.plans.feed.merges import conflict_ledger_merge, copy_refresh, order_upsert
from shipstop.plans.graphs.families import item_code_families
from shipstop.plans.graphs.replacements import replacement_chains
from shipstop.plans.learning.forecast import cancellation_forecast
from shipstop.plans.learning.linkage import learned_line_linkage
from shipstop.plans.learning.risk import cancellation_risk
from shipstop.plans.pulls.audit import page_overlap, payload_rows, pull_audit
from shipstop.plans.pulls.clearance import cancellation_clearance
from shipstop.plans.pulls.history import open_line_history, pull_diff, reconcile_as_of
from shipstop.plans.pulls.sites import site_scorecard
from shipstop.plans.quality.drift import copy_drift
from shipstop.plans.quality.profile import input_profile
from shipstop.plans.quality.validation import report_validation, shop_integrity
from shipstop.plans.reconciliation.backfill import reconcile_backfill, republish_window
from shipstop.plans.reconciliation.delta import reconcile_delta
from shipstop.plans.reconciliation.job import (
    cancelled_lines,
    open_lines,
    reconcile,
    reconcile_indexed_export,
    reconcile_responses,
)
from shipstop.plans.reconciliation.requests import is_empty, window_arguments
from shipstop.plans.reconciliation.variants import (
    reconcile_one_to_one,
    reconcile_widened,
    refund_worklist,
)
from shipstop.plans.reports.warehouse import report_filter, report_page, report_sort
from shipstop.plans.steps.result import (
    all_matches,
    conflict_count,
    empty_result,
    export_report,
    indexed_conflicts,
    published_records,
    published_summary,
)
from shipstop.plans.steps.shop import (
    creation_day_parts,
    creation_days,
    numbered_items,
    orders_in_window,
    orders_with_items,
    orders_with_status,
    weekly_output_names,
    whole_quantities,
)
from shipstop.plans.steps.warehouse import (
    chosen_columns,
    due_times,
    keys_due_in_window,
    plain_due_dates,
    renamed_report,
    typed_report,
)
from shipstop.streaming.conflicts import stream_cancellation_alerts, stream_reconcile
from shipstop.streaming.orders import (
    stream_hourly_cancellations,
    stream_order_state,
    stream_reopened_orders,
)
from shipstop.streaming.responses import stream_pull_completion, stream_response_ingest

__all__ = [
    "all_matches",
    "approx_heavy_skus",
    "approx_lead_times",
    "approx_window_sizes",
    "audit_sample",
    "backlog_ageing",
    "cancellation_clearance",
    "cancellation_cohorts",
    "cancellation_forecast",
    "cancellation_risk",
    "cancelled_key_screen",
    "cancelled_lines",
    "change_log_compaction",
    "chosen_columns",
    "conflict_count",
    "conflict_ledger_merge",
    "conflict_rollup",
    "copy_drift",
    "copy_refresh",
    "creation_day_parts",
    "creation_days",
    "daily_conflict_trend",
    "due_times",
    "empty_result",
    "export_report",
    "feed_gaps",
    "feed_lateness",
    "indexed_conflicts",
    "input_profile",
    "is_empty",
    "item_catalog",
    "item_code_families",
    "key_balance",
    "keys_due_in_window",
    "learned_line_linkage",
    "missed_cancellations",
    "near_miss_keys",
    "numbered_items",
    "open_line_history",
    "open_line_outcomes",
    "open_lines",
    "order_status_history",
    "order_upsert",
    "orders_in_window",
    "orders_with_items",
    "orders_with_status",
    "page_overlap",
    "payload_rows",
    "plain_due_dates",
    "published_records",
    "published_summary",
    "pull_audit",
    "pull_diff",
    "reconcile",
    "reconcile_as_of",
    "reconcile_backfill",
    "reconcile_delta",
    "reconcile_indexed_export",
    "reconcile_one_to_one",
    "reconcile_responses",
    "reconcile_widened",
    "refund_worklist",
    "renamed_report",
    "replacement_chains",
    "report_filter",
    "report_page",
    "report_sort",
    "report_validation",
    "republish_window",
    "schedule_blind_spots",
    "shop_integrity",
    "site_scorecard",
    "sku_cancellation_spikes",
    "sku_typo_candidates",
    "stale_windows",
    "status_transitions",
    "stock_reallocation",
    "stream_cancellation_alerts",
    "stream_hourly_cancellations",
    "stream_order_state",
    "stream_pull_completion",
    "stream_reconcile",
    "stream_reopened_orders",
    "stream_response_ingest",
    "top_conflict_skus",
    "typed_report",
    "unknown_orders",
    "unsent_order_lines",
    "weekly_output_names",
    "whole_quantities",
    "window_arguments",
]
