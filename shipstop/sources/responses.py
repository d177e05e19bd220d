"""Stored responses from the warehouse's report service.

A *pull* is one extract of a site's report, fetched in *pages*. Failed pages are retried, so a page
may have any number of responses. The latest successful response is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from shipstop.functions.columns import is_true
from shipstop.operators.csv_records import expand_records
from shipstop.operators.joins import ChildJoin, lookup
from shipstop.operators.sizing import is_auto_broadcastable
from shipstop.schemas import REPORT_FIELDS
from shipstop.storage import materialize

PULL_KEY = ["site_id", "pulled_at"]
PAGE_KEY = [*PULL_KEY, "page_num"]


def is_successful() -> Column:
    """Check whether a response succeeded. The result code is nonzero on error and null on timeout."""
    return is_true(col("result_code") == 0)


def aggregate_page_states(responses: DataFrame) -> DataFrame:
    """Aggregate responses to one row per page without reading payloads. Supports streaming input."""
    return responses.groupBy(*PAGE_KEY).agg(
        count("*").alias("responses"),
        count_if(~is_successful()).alias("failed_responses"),
        F.max("page_count").alias("page_count"),
        F.max("total_count").alias("total_count"),
        F.min(when(is_successful(), col("response_id"))).alias("first_success"),
    )


def aggregate_pull_states(page_states: DataFrame) -> DataFrame:
    """Roll up page states to one row per pull, checking completeness against its expected pages."""
    page_counts = page_states.groupBy(*PULL_KEY).agg(
        F.max("page_count").alias("page_count")
    )
    is_expected = col("page_num").between(1, col("page_count"))
    is_fetched = col("first_success").isNotNull()
    pulls = (
        lookup(page_states.drop("page_count"), page_counts, PULL_KEY, "inner")
        .groupBy(*PULL_KEY, "page_count")
        .agg(
            F.sum("responses").alias("responses"),
            F.sum("failed_responses").alias("failed_responses"),
            F.max("total_count").alias("total_count"),
            count_if(is_expected & is_fetched).alias("pages_read"),
            count_if(is_expected & ~is_fetched).alias("failed_pages"),
            F.max(when(is_expected, col("first_success"))).alias("completed_by"),
        )
    )
    remaining_pages = greatest("page_count", lit(0)) - col("pages_read")
    return pulls.withColumns(
        {
            "missing_pages": remaining_pages - col("failed_pages"),
            "complete": remaining_pages == 0,
            "completed_by": when(remaining_pages == 0, col("completed_by")),
        }
    )


def get_complete_pulls(responses: DataFrame) -> DataFrame:
    """Return the keys of the pulls whose pages were all fetched successfully."""
    return (
        aggregate_pull_states(aggregate_page_states(responses))
        .where("complete")
        .select(PULL_KEY)
    )


def get_latest_complete_pulls(responses: DataFrame) -> DataFrame:
    """Return each site's latest complete pull, with a null timestamp and page count if it has none."""
    pull = when(col("complete"), struct("pulled_at", "page_count"))
    latest = (
        aggregate_pull_states(aggregate_page_states(responses))
        .groupBy("site_id")
        .agg(F.max(pull).alias("pull"))
    )
    return latest.select("site_id", "pull.*")


def select_page_responses(responses: DataFrame) -> DataFrame:
    """Return the latest successful ``response_id`` for each fetched page without reading payloads."""
    successes = responses.where(col("result_code") == 0)
    return successes.groupBy(*PAGE_KEY).agg(F.max("response_id").alias("response_id"))


def with_payloads(selected: DataFrame, responses: DataFrame) -> DataFrame:
    """Join the ``detail`` payload onto each of the ``selected`` responses.

    Only payloads within the selected ID range are read. They are shuffled at most once, partitioned
    by their unique ID, so every task is used even when the data is skewed towards one site.
    """
    payloads = responses.select("response_id", "detail")
    if not is_auto_broadcastable(responses):
        return ChildJoin(materialize(selected), payloads, "response_id").inner()
    # Payloads compress so well that even a small table is worth parsing in parallel.
    num_partitions = responses.sparkSession.sparkContext.defaultParallelism
    repartitioned = payloads.repartition(num_partitions, "response_id")
    return selected.hint("shuffle_hash").join(repartitioned, "response_id")


def parse_page_records(
    responses: DataFrame, pulls: DataFrame | None = None
) -> DataFrame:
    """Parse every page into records, including malformed ones; see ``expand_records``.

    If given, ``pulls`` (one row per pull) filters the pages and adds its non-key columns to them.
    """
    selected = select_page_responses(responses)
    if pulls is not None:
        selected = lookup(selected, pulls, PULL_KEY, "inner")
    return expand_records(with_payloads(selected, responses), "detail", REPORT_FIELDS)
