"""Evaluate the models on held-out data and edge-case input."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.cleaning.labelled import LabelledSources
from starhouse.models import queries
from starhouse.models.cancellation import score_recent_orders
from starhouse.models.categories import suggest_categories
from starhouse.models.forecast import backtest_forecast
from starhouse.models.segments import segment_buyers
from starhouse.models.unusual_files import VOLUME, score_files
from starhouse.schemas import DIM_PRODUCTS, FACT_ORDERS
from starhouse.sources.tables import read_raw, read_tables
from tests.support import to_multiset, create_df, values


def fact(spark, customer_dates):
    """Build a synthetic orders fact table from (customer ID, order date) pairs."""
    orders = [
        (None, customer, "P1", 1, day, Decimal(5), "Shipped")
        for customer, day in customer_dates
    ]
    return create_df(spark, FACT_ORDERS, orders)


def in_last_days(orders, days):
    return (
        F.col("order_date")
        > orders.agg(F.date_sub(F.max("order_date"), days)).first()[0]
    )


@pytest.mark.parametrize(("scale", "accuracy"), [("sf0.01", 0.6), ("sf0.1", 0.75)])
def test_category_model_meets_holdout_accuracy_threshold(
    spark, data_folder, scale, accuracy
):
    result = queries.predict_product_category(spark, data_folder(scale)).toPandas()
    holdout = result.dropna(subset="known_category")
    assert (holdout.known_category == holdout.predicted_category).mean() >= accuracy
    assert (holdout.row_no % 5 == 0).all() and result.confidence.between(0, 1).all()


def test_category_model_uses_tokens_seen_only_once(spark):
    examples = [
        ("red kite", "Toys"),
        ("red ball", "Toys"),
        ("red atlas", "Maps"),
        ("red", "Maps"),
    ]
    train_df = create_df(
        spark, DIM_PRODUCTS, [("P", name, category, 5) for name, category in examples]
    )
    test_df = create_df(
        spark, DIM_PRODUCTS, [("1", "atlas", None, 5), ("2", "kite", None, 5)]
    )
    predictions = suggest_categories(train_df, test_df.drop("category"))
    assert values(predictions, "predicted_category", "product_id") == ["Maps", "Toys"]


def test_category_model_handles_single_class_and_empty_training_sets(spark):
    products = create_df(
        spark, DIM_PRODUCTS, [("P1", None, "Toys", None), ("P2", "", "Toys", -1)]
    )
    for train_df, expected in (
        (products, ("Toys", 1.0)),
        (products.limit(0), (None, None)),
    ):
        predictions = suggest_categories(train_df, products.drop("category"))
        assert to_multiset(predictions.select("predicted_category", "confidence")) == {
            expected: 2
        }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_cancellation_model_meets_auc_and_calibration_thresholds(
    spark, data_folder, scale
):
    result = queries.predict_order_cancellation(spark, data_folder(scale)).toPandas()
    n_positive = result.cancelled.sum()
    n_negative = (~result.cancelled).sum()
    u_statistic = (
        result.probability.rank()[result.cancelled].sum()
        - n_positive * (n_positive + 1) / 2
    )
    assert u_statistic / (n_positive * n_negative) >= 0.68
    assert result.probability.mean() == pytest.approx(result.cancelled.mean(), abs=0.04)


def test_recent_order_statuses_do_not_leak_into_scores(spark, data_folder):
    table_names = ("fact_orders", "dim_customers", "dim_products")
    orders, *dimensions = read_tables(spark, data_folder("sf0.001"), *table_names)
    status = F.when(in_last_days(orders, 28), "Cancelled").otherwise(F.col("status"))
    scores = (
        to_multiset(score_recent_orders(df, *dimensions).drop("cancelled"))
        for df in (orders, orders.withColumn("status", status).repartition(3))
    )
    assert next(scores) == next(scores)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_four_week_mean_baseline(spark, data_folder, scale):
    result = queries.forecast_daily_orders(spark, data_folder(scale)).toPandas()
    errors = (
        result[["forecast_orders", "baseline_orders"]]
        .sub(result.actual_orders, axis=0)
        .abs()
    )
    assert len(result) == 5 * 14
    assert errors.forecast_orders.sum() <= 0.85 * errors.baseline_orders.sum()


def test_forecast_zero_fills_missing_days_and_does_not_train_on_holdout(spark):
    end_date = date(2025, 3, 31)
    products = create_df(spark, DIM_PRODUCTS, [("P1", "Kite", "Toys", 1)])
    history = [
        ("C1", end_date - timedelta(days_ago)) for days_ago in (14, 14, 41, 42, 90)
    ]
    results = [
        backtest_forecast(fact(spark, history + [("C1", end_date)] * count), products)
        .orderBy("order_date")
        .toPandas()
        for count in (1, 50)
    ]
    assert list(results[1].order_date) == [
        end_date - timedelta(days_ago) for days_ago in range(13, -1, -1)
    ]
    assert list(results[1].actual_orders) == [0] * 13 + [50]
    assert set(results[1].baseline_orders) == {3 / 28}
    assert results[0].forecast_orders.equals(results[1].forecast_orders)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_form_five_compact_clusters(spark, data_folder, scale):
    result = queries.segment_customers(spark, data_folder(scale)).toPandas()
    log_features = np.log1p(
        result[["recency_days", "orders", "lifetime_value"]].astype(float).clip(0)
    )
    points = (
        (log_features - log_features.mean()) / log_features.std(ddof=0)
    ).to_numpy()
    assert set(result.segment) == set(range(5))
    centroids = np.array(
        [points[result.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert ((points - centroids[result.segment]) ** 2).sum() <= 0.4 * (points**2).sum()
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.95


@pytest.mark.parametrize(("buyers", "sizes"), [("abc", [3]), ("aabc", [1, 2])])
def test_customers_with_identical_features_share_a_segment(spark, buyers, sizes):
    segmented_df = segment_buyers(
        fact(spark, [(buyer, date(2025, 1, 1)) for buyer in buyers])
    )
    assert sorted(to_multiset(segmented_df.select("segment")).values()) == sizes


def test_only_corrupted_files_are_flagged_as_new_anomalies(spark, data_folder):
    raw = read_raw(spark, data_folder("sf0.01"))
    flagged_before = set(
        to_multiset(score_files(LabelledSources(raw)).where("unusual")[["source_file"]])
    )
    assert len(flagged_before) == 2

    # Inject synthetic anomalies: a truncated file, a new date format, unknown statuses, and
    # all-zero amounts, which drop the missing-amount rate to zero.
    truncated, reformatted, bad_status, zeroed = (
        f"orders_2025-03-{day}.csv" for day in (10, 19, 27, 25)
    )
    source_file = F.col("source_file")
    corruptions = {
        "order_date": F.when(source_file == reformatted, "19-Mar-2025").otherwise(
            F.col("order_date")
        ),
        "status": F.when(source_file == bad_status, "sent").otherwise(F.col("status")),
        "amount": F.when(source_file == zeroed, "0").otherwise(F.col("amount")),
    }
    orders = raw.orders.where(
        (source_file != truncated) | (F.col("row_no") % 5 == 0)
    ).withColumns(corruptions)
    scores = (
        score_files(LabelledSources(raw.with_tables(orders=orders)))
        .where("unusual")
        .collect()
    )
    assert {
        row.source_file: row.metric for row in scores if row[:1] not in flagged_before
    } == {
        truncated: VOLUME,
        reformatted: "D-Mon-Y dates",
        bad_status: "rejected for unknown status",
        zeroed: "missing amount",
    }
    assert {
        row.direction for row in scores if row.source_file in (truncated, zeroed)
    } == {"low"}


@pytest.mark.parametrize(
    ("job", "sound"),
    [
        (queries.predict_product_category, "confidence BETWEEN 0 AND 1"),
        (queries.predict_order_cancellation, "probability BETWEEN 0 AND 1"),
        (queries.forecast_daily_orders, "forecast_orders BETWEEN 0 AND 1e9"),
        (queries.segment_customers, "segment BETWEEN 0 AND 4"),
        (queries.detect_unusual_order_files, "score BETWEEN 0 AND 1e9"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, data_folder, job, sound):
    assert set(
        to_multiset(job(spark, data_folder("unloadable")).selectExpr(sound))
    ) == {(True,)}
    assert job(spark, data_folder("empty")).collect() == []
