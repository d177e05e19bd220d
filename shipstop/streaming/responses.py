"""Streaming jobs that consume responses from the report service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shipstop.operators.csv_records import (
    expand_records,
    get_malformed_records,
    get_valid_records,
)
from shipstop.operators.joins import semi_join, lookup
from shipstop.operators.sizing import prune_history
from shipstop.plans.lines import typed_lines
from shipstop.schemas import REPORT_FIELDS, TABLE_SCHEMAS
from shipstop.session import run_concurrently
from shipstop.sinks.destination import Destination
from shipstop.sinks.incremental import AppendTable, KeyedTable
from shipstop.sources.responses import (
    PAGE_KEY,
    PULL_KEY,
    select_page_responses,
    aggregate_page_states,
    aggregate_pull_states,
    is_successful,
    with_payloads,
)
from shipstop.sources.tables import Tables
from shipstop.storage import materialize
from shipstop.streaming.runner import process_available_batches

_PULL_KEY_SCHEMA = "site_id bigint, pulled_at timestamp_ntz"
_PAGE_KEY_SCHEMA = f"{_PULL_KEY_SCHEMA}, page_num int"
_LINES_SCHEMA = (
    f"{_PAGE_KEY_SCHEMA}, record_no bigint, response_id bigint, "
    "order_no string, requested_ts timestamp_ntz, item_name string, sku string"
)
_PAGE_STATES_SCHEMA = (
    f"{_PAGE_KEY_SCHEMA}, responses bigint, failed_responses bigint, page_count int, total_count bigint, "
    "first_success bigint"
)
_PROGRESS_SCHEMA = (
    f"{_PULL_KEY_SCHEMA}, page_count int, pages_read bigint, failed_responses bigint, "
    "complete boolean, completed_by bigint"
)


class ResponseLoader:
    """Parses a batch of responses and upserts the records into the line table, keyed by page."""

    def __init__(self, spark: SparkSession, output: Destination) -> None:
        self.lines = KeyedTable(
            spark, output.path("report_lines"), _LINES_SCHEMA, PAGE_KEY
        )
        self._loaded = KeyedTable(
            spark,
            output.path("loaded_pages"),
            f"{_PAGE_KEY_SCHEMA}, response_id bigint",
            PAGE_KEY,
        )
        self._failed = AppendTable(
            spark,
            output.path("quarantine", "report_lines", "failed_replies"),
            TABLE_SCHEMAS["report_responses"],
        )
        self._malformed = AppendTable(
            spark,
            output.path("quarantine", "report_lines", "malformed_records"),
            "response_id bigint, record_no bigint, record string",
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        updated_pages = self._loaded.upsert(
            self._newer_replies(batch, batch_id), batch_id
        )
        records = materialize(
            expand_records(with_payloads(updated_pages, batch), "detail", REPORT_FIELDS)
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self._failed.append(batch.where(~is_successful()), batch_id),
            lambda: self._malformed.append(
                get_malformed_records(records, "response_id"), batch_id
            ),
            # Clear the updated pages so stale lines are removed even when a retry has no records.
            lambda: self.lines.upsert(
                typed_lines(get_valid_records(records)), batch_id, clear=updated_pages
            ),
        )

    def _newer_replies(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Return the batch's latest successful response per page, if newer than any already loaded."""
        loaded = prune_history(self._loaded.read(before=batch_id), batch, "pulled_at")
        loaded = loaded.withColumnRenamed("response_id", "had")
        candidates = lookup(select_page_responses(batch), loaded, PAGE_KEY)
        return candidates.where(col("had").isNull() | (col("had") < col("response_id")))


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest responses into a line table incrementally; a retried page replaces its earlier lines."""
    output = Destination(spark, destination)
    loader = ResponseLoader(spark, output)
    responses = Tables(spark, data_dir).stream("report_responses", files_per_batch)
    process_available_batches(
        responses, loader, output.path("checkpoints", "report_lines")
    )
    return loader.lines.read()


def stream_pull_completion(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track each pull's progress and flag when it is complete and ready to reconcile.

    State is keyed by page, so each entry stays small even for a very large pull. Each batch then
    re-aggregates the pulls whose pages it updated.
    """
    output = Destination(spark, destination)
    pages = KeyedTable(
        spark, output.path("page_progress"), _PAGE_STATES_SCHEMA, PAGE_KEY
    )
    pulls = KeyedTable(spark, output.path("pull_progress"), _PROGRESS_SCHEMA, PULL_KEY)

    def update_pulls(batch: DataFrame, batch_id: int) -> None:
        updated_pages = pages.upsert(batch, batch_id)
        affected_pull_pages = semi_join(
            prune_history(pages.read(), updated_pages, "pulled_at"),
            updated_pages,
            PULL_KEY,
        )
        pulls.upsert(aggregate_pull_states(affected_pull_pages), batch_id)

    page_states = aggregate_page_states(
        Tables(spark, data_dir).stream("report_responses", files_per_batch)
    )
    process_available_batches(
        page_states, update_pulls, output.path("checkpoints", "pull_progress")
    )
    return pulls.read()
