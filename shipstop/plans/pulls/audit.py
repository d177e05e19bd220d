"""Audit each pull's contents and detect records lost or duplicated by pagination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, least, lit, try_add, when

from shipstop.functions.columns import or_zero
from shipstop.operators.csv_records import get_malformed_records, get_valid_records
from shipstop.schemas import REPORT_FIELDS
from shipstop.sinks.destination import Destination
from shipstop.sources.responses import (
    PAGE_KEY,
    PULL_KEY,
    parse_page_records,
    aggregate_page_states,
    aggregate_pull_states,
)
from shipstop.sources.tables import Tables
from shipstop.storage import materialize


def audit_pulls(responses: DataFrame) -> DataFrame:
    """Return one row per pull with its page counts, record counts and audit verdict."""
    record_counts = (
        parse_page_records(responses)
        .groupBy(PULL_KEY)
        .agg(
            count_if(~col("malformed")).alias("good"),
            count_if("malformed").alias("bad"),
        )
    )
    verdict = (
        when(~col("complete"), "incomplete")
        .when(col("total_count") == or_zero("good"), "ok")
        .otherwise("miscounted")
    )
    pulls = aggregate_pull_states(aggregate_page_states(responses)).join(
        record_counts, PULL_KEY, "left"
    )
    return pulls.select(
        *PULL_KEY,
        "responses",
        "page_count",
        "total_count",
        "failed_pages",
        "missing_pages",
        or_zero("good").alias("good_records"),
        or_zero("bad").alias("bad_records"),
        verdict.alias("verdict"),
    )


def find_overlapping_pages(records: DataFrame) -> DataFrame:
    """Return the pages that share a record with the previous page.

    Each record is counted under its own page and under the next, so the payloads are parsed
    once and no self-join is needed.
    """
    is_current_page = col("step") == 0
    record_counts = (
        records.withColumn("step", explode(lit([0, 1])))
        .withColumn("page_num", try_add("page_num", "step"))
        .groupBy(*PAGE_KEY, *REPORT_FIELDS)
        .agg(
            count_if(is_current_page).alias("own"),
            count_if(~is_current_page).alias("previous"),
        )
    )
    pages = record_counts.groupBy(PAGE_KEY).agg(
        F.sum("own").alias("records"),
        count_if(least("own", "previous") > 0).alias("shared_records"),
    )
    return pages.where("shared_records > 0")


def payload_rows(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Parse the CSV payloads of all stored responses into rows, quarantining malformed records."""
    records = materialize(parse_page_records(Tables(spark, data_dir).responses))
    output = Destination(spark, destination)
    output.quarantine(
        "payload_rows", malformed_records=get_malformed_records(records, "response_id")
    )
    return get_valid_records(records).select(*PAGE_KEY, "record_no", *REPORT_FIELDS)


def pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every paginated pull of the report for failed or missing pages and lost records."""
    return audit_pulls(Tables(spark, data_dir).responses)


def page_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect reports that changed during pagination by finding duplicates on consecutive pages."""
    return find_overlapping_pages(
        get_valid_records(parse_page_records(Tables(spark, data_dir).responses))
    )
