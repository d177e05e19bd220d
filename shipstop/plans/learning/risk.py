"""Predict the probability that a new order will be cancelled or closed.

An order's categorical features are its store, time of day, products and product lines. The model
consists of a target encoding table of cancellation counts per category, which grows with the
catalogue and stays distributed, and a few regression weights that combine the encoded features.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, hour, substring_index, when

from shipstop.functions.columns import is_true, or_zero
from shipstop.functions.dates import date_literal, day_start
from shipstop.functions.statuses import is_cancelled
from shipstop.operators.joins import lookup, union_by_name
from shipstop.operators.logistic import fit_logistic, predict_probability
from shipstop.plans.lines import shop_lines
from shipstop.session import run_concurrently
from shipstop.sinks.destination import Destination
from shipstop.sinks.snapshots import SnapshotTable
from shipstop.sources.tables import Tables
from shipstop.storage import materialize

DEFAULT_CUTOFF = date(2021, 6, 1)
HOURS_PER_BAND = 3

# Prior weight, in orders, for smoothing a category's cancellation rate toward the base rate.
PRIOR_ORDERS = 60

# Encodings are fixed-point integers in millionths, so sums are exact regardless of row order.
_FIXED_POINT_SCALE = 1_000_000

_ORDER_COLUMNS = ["entity_id", "cancelled"]
_FEATURE_KEY = ["kind", "value"]
_FEATURE_KINDS = ("store", "hours", "sku", "product_line")


def train_risk_model(orders: DataFrame, items: DataFrame, model_path: str) -> None:
    """Train on ``orders`` with known outcomes and save the model to ``model_path``."""
    label = col("cancelled").cast("int")
    products, (base_rate,) = run_concurrently(
        orders.sparkSession,
        lambda: materialize(_get_order_products(orders, items)),
        orders.agg(or_zero(avg(_label().cast("int")))).first,
    )
    categories = _extract_categorical_features(orders, products)
    category_counts = materialize(
        categories.groupBy(_FEATURE_KEY).agg(
            count("*").alias("seen"), F.sum(label).alias("lost")
        )
    )
    # Use leave-one-out encoding, otherwise a rare product would leak the order's label.
    encoding = _target_encode(col("lost") - label, col("seen") - 1, base_rate)
    training_data = _aggregate_features(
        lookup(categories, category_counts, _FEATURE_KEY), encoding
    )
    weights = fit_logistic(
        training_data, training_data.drop("entity_id", "cancelled").columns, "cancelled"
    )
    SnapshotTable(orders.sparkSession, model_path).commit(
        category_counts, base_rate=base_rate, weights=weights
    )


def score_orders(orders: DataFrame, items: DataFrame, model_path: str) -> DataFrame:
    """Return each order's actual outcome and the ``risk`` predicted by the model at ``model_path``."""
    model = SnapshotTable(orders.sparkSession, model_path).require()
    encoding = _target_encode(col("lost"), col("seen"), model.notes["base_rate"])
    categories = _extract_categorical_features(
        orders, _get_order_products(orders, items)
    )
    features = _aggregate_features(
        lookup(categories, model.rows, _FEATURE_KEY), encoding
    )
    risk = predict_probability(model.notes["weights"])
    return features.select("entity_id", "cancelled", risk.alias("risk"))


def cancellation_risk(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    destination: str | None = None,
) -> DataFrame:
    """Train on orders before the cutoff and score the rest by risk of being cancelled or closed."""
    tables = Tables(spark, data_dir)
    model_path = Destination(spark, destination).path("cancellation_risk_model")
    is_before_cutoff = col("created_at") < day_start(date_literal(cutoff))
    train_risk_model(tables.orders.where(is_before_cutoff), tables.items, model_path)
    return score_orders(
        tables.orders.where(~is_before_cutoff), tables.items, model_path
    )


def _label() -> Column:
    return is_true(is_cancelled()).alias("cancelled")


def _get_order_products(orders: DataFrame, items: DataFrame) -> DataFrame:
    lines = shop_lines(orders.select("entity_id", _label()), items)
    return lines.select(*_ORDER_COLUMNS, "sku").dropna().distinct()


def _extract_categorical_features(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Unpivot each order's features into rows. The product line of SKU ``HM-1234`` is ``HM``."""
    order_features = orders.select(
        "entity_id",
        _label(),
        col("store_id").cast("string").alias("store"),
        floor(hour("created_at") / HOURS_PER_BAND).cast("string").alias("hours"),
    )
    product_line = when(
        col("sku").contains("-"), substring_index("sku", "-", 1)
    ).otherwise("")
    product_features = products.withColumn("product_line", product_line)
    return union_by_name(
        df.unpivot(_ORDER_COLUMNS, None, *_FEATURE_KEY)
        for df in (order_features, product_features)
    )


def _target_encode(
    cancelled_count: Column, total_count: Column, base_rate: float
) -> Column:
    """Return a category's smoothed rate minus the base rate in fixed point, or 0 if it is unseen."""
    return or_zero(
        (cancelled_count - total_count * base_rate)
        / (total_count + PRIOR_ORDERS)
        * _FIXED_POINT_SCALE
    ).cast("bigint")


def _aggregate_features(categories: DataFrame, encoding: Column) -> DataFrame:
    encoding_by_kind = {
        kind: when(col("kind") == kind, col("effect")) for kind in _FEATURE_KINDS
    }
    aggregations = {kind: avg(encoding_by_kind[kind]) for kind in _FEATURE_KINDS}
    aggregations["all_skus"] = F.sum(encoding_by_kind["sku"])
    return (
        categories.withColumn("effect", encoding)
        .groupBy(_ORDER_COLUMNS)
        .agg(
            *[
                (or_zero(expr) / _FIXED_POINT_SCALE).alias(name)
                for name, expr in aggregations.items()
            ]
        )
    )
