"""Forecast daily cancelled orders per store.

Most stores have too little data to model individually, so the trend and weekly seasonality are
fitted to the total of all stores. That total is then allocated by each store's weekday share.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    get,
    lit,
    posexplode,
    when,
)

from shipstop.date_window import DateWindow
from shipstop.functions.columns import or_zero
from shipstop.functions.dates import date_literal
from shipstop.functions.statuses import is_cancelled
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

DEFAULT_HISTORY = DateWindow(date(2021, 1, 1), date(2021, 5, 31))
DEFAULT_HORIZON = DateWindow(date(2021, 6, 1), date(2021, 6, 30))

# Prior weight, in orders, for smoothing a store's weekday share toward its overall share.
PRIOR_ORDERS = 2_000


def daily_cancellations(orders: DataFrame) -> DataFrame:
    """Count cancelled or closed orders per store and creation date, as ``actual``."""
    cancellations = orders.where(is_cancelled()).select(
        "store_id", col("created_at").cast("date").alias("order_day")
    )
    return (
        cancellations.dropna()
        .groupBy("store_id", "order_day")
        .agg(count("*").alias("actual"))
    )


def forecast_stores(
    daily_counts: DataFrame, history: DateWindow, horizon: DateWindow
) -> DataFrame:
    """Forecast each day of ``horizon`` for every store that had a cancellation in ``history``."""
    history_counts = daily_counts.where(history.holds_day(col("order_day")))
    # Collects only one row per day of history, regardless of the number of stores and orders.
    daily_totals = dict(history_counts.groupBy("order_day").sum("actual").collect())
    weekday_totals = [
        sum(n for day, n in daily_totals.items() if day.weekday() == w)
        for w in range(7)
    ]

    weekday = F.weekday("order_day")
    weekday_counts = [
        or_zero(F.sum(when(weekday == w, col("actual")))) for w in range(7)
    ]
    store_stats = history_counts.groupBy("store_id").agg(
        (F.sum("actual") / max(sum(weekday_totals), 1)).alias("share"),
        array(*weekday_counts).alias("by_weekday"),
    )
    predicted_totals = lit(_forecast_totals(daily_totals, history, horizon)).cast(
        "array<double>"
    )
    smoothed_share = (get("by_weekday", weekday) + PRIOR_ORDERS * col("share")) / (
        get(lit(weekday_totals), weekday) + PRIOR_ORDERS
    )
    forecasts = (
        store_stats.select("*", posexplode(predicted_totals).alias("offset", "total"))
        .withColumn("order_day", date_add(date_literal(horizon.start), "offset"))
        .withColumn("forecast", col("total") * smoothed_share)
    )
    return forecasts.join(daily_counts, ["store_id", "order_day"], "left").select(
        "store_id", "order_day", or_zero("actual").alias("actual"), "forecast"
    )


def cancellation_forecast(
    spark: SparkSession,
    data_dir: str,
    history: DateWindow = DEFAULT_HISTORY,
    horizon: DateWindow = DEFAULT_HORIZON,
) -> DataFrame:
    """Forecast each store's daily cancelled orders to plan staffing for manual refunds."""
    daily_counts = materialize(daily_cancellations(Tables(spark, data_dir).orders))
    return forecast_stores(daily_counts, history, horizon)


def _forecast_totals(
    daily_totals: Mapping[date, int], history: DateWindow, horizon: DateWindow
) -> list[float]:
    """Fit a linear trend with multiplicative weekly seasonality and extrapolate over ``horizon``."""
    if not daily_totals:
        return [0.0] * len(horizon.dates())
    counts = np.array(
        [daily_totals.get(day, 0) for day in history.dates()], dtype=float
    )
    history_offsets = np.arange(len(counts))
    horizon_offsets = np.array(
        [(day - history.start).days for day in horizon.dates()], dtype=int
    )

    seasonality = np.ones(7)
    for phase in history_offsets[:7]:
        seasonality[phase] = counts[phase::7].mean() / counts.mean()

    def build_design_matrix(offsets: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [seasonality[offsets % 7], seasonality[offsets % 7] * offsets]
        )

    coefficients, *_ = np.linalg.lstsq(
        build_design_matrix(history_offsets), counts, rcond=None
    )
    return np.maximum(build_design_matrix(horizon_offsets) @ coefficients, 0).tolist()
