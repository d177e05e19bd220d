"""Evaluate the ML models on held-out data."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shipstop import jobs
from shipstop.plans.learning import forecast, linkage, risk
from shipstop.sources.tables import Tables
from tests.datasets import write_tables
from tests.support import assert_rows, rows

IS_SCORED = "created_at >= TIMESTAMP_NTZ '2021-06-01'"


def area_under_roc(scores) -> float:
    positives = int(scores.cancelled.sum())
    rank_sum = scores.risk.rank()[scores.cancelled].sum()
    return (
        (rank_sum - positives * (positives + 1) / 2)
        / positives
        / (len(scores) - positives)
    )


@pytest.mark.parametrize(
    ("tables", "least"), [("sample_dir", 0.60), ("large_sample_dir", 0.65)]
)
def test_risk_model_meets_minimum_auc_on_held_out_orders(spark, request, tables, least):
    scores = jobs.cancellation_risk(spark, request.getfixturevalue(tables)).toPandas()
    assert area_under_roc(scores) >= least


def test_risk_model_scores_all_new_orders_without_label_leakage(
    spark, messy_dir, tmp_path
):
    tables = Tables(spark, messy_dir)
    new_orders = tables.orders.where(IS_SCORED)
    scored = jobs.cancellation_risk(spark, messy_dir, destination=str(tmp_path))
    assert_rows(scored.select("entity_id"), rows(new_orders.select("entity_id")))
    risk_scores = dict(rows(scored.select("entity_id", "risk")))
    assert all(0 <= score <= 1 for score in risk_scores.values())

    relabeled = new_orders.withColumns(
        {"status": lit("closed"), "updated_at": col("created_at")}
    )
    rescored = risk.score_orders(
        relabeled, tables.items, str(tmp_path / "cancellation_risk_model")
    )
    assert dict(rows(rescored.select("entity_id", "risk"))) == risk_scores


def test_forecast_outperforms_store_mean_baseline(spark, large_sample_dir):
    daily = forecast.daily_cancellations(Tables(spark, large_sample_dir).orders)
    history = daily.where(forecast.DEFAULT_HISTORY.holds_day(col("order_day")))
    means = dict(rows(history.groupBy("store_id").agg(F.sum("actual") / 151)))
    predictions = rows(jobs.cancellation_forecast(spark, large_sample_dir))

    assert len(predictions) == 30 * len(means)
    error = sum(abs(actual - predicted) for _, _, actual, predicted in predictions)
    assert error <= 0.85 * sum(
        abs(actual - means[store]) for store, _, actual, _ in predictions
    )


def test_forecast_ignores_orders_after_training_window(spark, messy_dir):
    daily = forecast.daily_cancellations(Tables(spark, messy_dir).orders)

    def predict(counts):
        return forecast.forecast_stores(
            counts, forecast.DEFAULT_HISTORY, forecast.DEFAULT_HORIZON
        )

    in_horizon = forecast.DEFAULT_HORIZON.holds_day(col("order_day"))
    assert_rows(
        predict(daily).where("actual > 0").drop("forecast"),
        rows(daily.where(in_horizon)),
    )
    expected = rows(
        predict(daily.where(col("order_day") < date(2021, 6, 1))).drop("actual")
    )
    assert_rows(predict(daily).drop("actual"), expected)
    assert expected and all(0 <= predicted < float("inf") for *_, predicted in expected)


def test_linkage_matches_corrupted_keys_and_rejects_orphans(spark, tmp_path):
    rng = Random(17)
    skus = [f"HM-{rng.randrange(10**7):07}" for _ in range(400)]
    baskets = {
        f"{order:08}": rng.sample(skus, 3) + ["WRAP"] for order in range(51_000, 52_500)
    }
    order_nos = rng.sample(list(baskets), len(baskets))
    # These synthetic corruptions differ from the kinds of typos the model is trained on.
    corruptions = [
        lambda order_no, sku: (f"{int(order_no)}.0", sku),
        lambda order_no, sku: (f" {order_no}", sku.lower()),
        lambda order_no, sku: (order_no, sku[:-2] + "O" + sku[-1]),
        lambda order_no, sku: (order_no, sku[1] + sku[0] + sku[2:]),
        lambda order_no, sku: (order_no[:-2] + "l" + order_no[-1], sku),
        lambda order_no, sku: (
            order_no[:3] + order_no[4] + order_no[3] + order_no[5:],
            sku,
        ),
        lambda order_no, sku: (order_no[:-1] + "l", sku[:-2] + "O" + sku[-1]),
    ]
    expected = {
        corruptions[index % len(corruptions)](order_no, sku): (order_no, sku)
        for index, order_no in enumerate(order_nos[:200])
        for sku in baskets[order_no]
    }
    orphan_keys = {
        (order_no, sku)
        for order_no in order_nos[200:250]
        for sku in baskets.pop(order_no)
    }
    valid_keys = [
        (order_no, sku) for order_no in order_nos[250:] for sku in baskets[order_no]
    ]
    report_keys = [*expected, *orphan_keys, *valid_keys, (None, "A")]
    tables = {
        "open_report": [(order_no, None, None, sku) for order_no, sku in report_keys],
        "sales_order": [
            (int(n), n, None, "processing", None, 1, None) for n in baskets
        ],
        "sales_order_item": [
            (int(n), sku, None) for n in baskets for sku in baskets[n]
        ],
    }
    links = rows(jobs.learned_line_linkage(spark, write_tables(tmp_path, tables)))

    assert sorted(link[:2] for link in links) == sorted([*expected, *orphan_keys])
    accepted = {link[:2]: link[3:5] for link in links if link[5] > 0.5}
    assert sum(
        accepted.get(key) == true_key for key, true_key in expected.items()
    ) >= 0.97 * len(expected)
    assert len(orphan_keys & set(accepted)) <= 0.05 * len(orphan_keys)


def test_synthetic_training_lines_do_not_affect_real_line_features(spark, sample_dir):
    tables = Tables(spark, sample_dir)

    def get_real_candidates(synthetic_line_count):
        config = linkage.SearchConfig(drill_lines=synthetic_line_count)
        _, candidates = linkage.find_candidates(
            tables.report, tables.orders, tables.items, config
        )
        return candidates.where("NOT is_drill")

    baseline = rows(get_real_candidates(0))
    assert baseline
    assert_rows(get_real_candidates(10**6), baseline)


@pytest.mark.parametrize(
    "name", ["cancellation_risk", "cancellation_forecast", "learned_line_linkage"]
)
def test_models_handle_empty_input(spark, empty_dir, name):
    assert getattr(jobs, name)(spark, empty_dir).isEmpty()
