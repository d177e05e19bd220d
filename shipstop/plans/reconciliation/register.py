"""Consolidated register of published windows, used to detect potential duplicate refunds."""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from shipstop import schemas, storage
from shipstop.date_window import OUTPUT_NAME_PATTERN
from shipstop.functions.columns import or_zero
from shipstop.operators.intervals import WINDOW_COLUMNS
from shipstop.operators.joins import anti_join
from shipstop.plans.lines import JOIN_KEY
from shipstop.plans.reconciliation.backfill import parse_window_from_name
from shipstop.sinks.destination import Destination
from shipstop.sinks.snapshots import SnapshotTable


def build_published_register(spark: SparkSession, destination: str) -> DataFrame:
    """Build the ``register`` table using only the window outputs published in a destination.

    Each row covers one order number and SKU: the number of ``windows`` and ``records`` it was
    published in, the ``surplus`` over its maximum count in any one window, and its earliest window.
    Outputs with no summary, or whose record count does not match the summary, are excluded and
    listed in the quarantine.
    """
    output = Destination(spark, destination)
    expected_counts = {
        **dict.fromkeys(storage.list_names(spark, output.uri)),
        **dict(output.finished()),
    }
    names = [
        name for name in expected_counts if re.fullmatch(OUTPUT_NAME_PATTERN, name)
    ]
    readable_names = [
        name
        for name in names
        if expected_counts[name] is not None
        and storage.exists(spark, output.folder_of(name))
    ]
    records = output.read(schemas.CONFLICTS_SCHEMA, readable_names)
    key_counts = storage.materialize(records.groupBy("csv_name", *JOIN_KEY).count())

    output_lengths = pa.array([expected_counts[name] for name in names], pa.int64())
    outputs = pa.table(
        {"csv_name": pa.array(names, pa.string()), "output_length": output_lengths}
    )
    actual_counts = key_counts.groupBy("csv_name").agg(F.sum("count").alias("records"))
    comparison = spark.createDataFrame(outputs).join(actual_counts, "csv_name", "left")
    invalid_outputs = comparison.where(
        ~col("output_length").eqNullSafe(or_zero("records"))
    )
    (quarantined,) = output.quarantine("register", outputs_left_out=invalid_outputs)

    first_window = F.min(struct(*parse_window_from_name()))
    register = (
        anti_join(key_counts.dropna(subset=JOIN_KEY), quarantined, ["csv_name"])
        .groupBy(JOIN_KEY)
        .agg(
            count("*").alias("windows"),
            F.sum("count").alias("records"),
            (F.sum("count") - F.max("count")).alias("surplus"),
            *(
                first_window[bound].alias(name)
                for bound, name in zip(WINDOW_COLUMNS, ("first_start", "first_end"))
            ),
        )
    )
    return SnapshotTable(spark, output.path("register")).commit(register).rows
