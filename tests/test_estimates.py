"""Validate approximate aggregates against exact results, and ML models against holdout orders."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import product
from operator import itemgetter

import numpy as np
import pytest

from comanda.periods import (
    FORECAST_START_DATE,
    HOLDOUT_START_TIME,
    LOG_START_TIME,
    PERIOD_END,
)
from comanda.plans import history, predictions, sales, sql
from tests.brute_force.values import index_by_key, group_by_key, instant, select_fields
from tests.support.compare import assert_same_rows, select_columns, rows_of
from tests.support.datasets import write_dataset

ORDER_KEY = ("local_id", "pedido_id")


@pytest.fixture
def large(datasets):
    """Return a dataset with enough orders to measure model accuracy."""
    return datasets("sf0.1")


def parse_order_timestamps(data):
    return [
        {**row, "created_at": created_at}
        for row in data["pedidos"]
        if (created_at := instant(row["created_at"]))
    ]


def get_product_ids(order):
    return [
        line["producto_id"]
        for line in order["productos"] or []
        if line and line["producto_id"] is not None
    ]


def column(rows, name):
    return np.array([row[name] for row in rows], dtype=float)


def test_approx_distinct_customers(spark, data):
    emails_by_group = defaultdict(list)
    for order in filter(itemgetter("correo"), parse_order_timestamps(data)):
        day = order["created_at"].date()
        for group in product(
            [order["local_id"], None], [day - timedelta(day.weekday()), None]
        ):
            emails_by_group[group].append(order["correo"])

    result = index_by_key(
        rows_of(sales.approx_distinct_customers(spark, data.path)), "local_id", "week"
    )
    assert result.keys() == emails_by_group.keys()
    for group, emails in emails_by_group.items():
        assert result[group]["total_pedidos"] == len(emails)
        assert result[group]["customers"] == pytest.approx(
            len(set(emails)), rel=0.05, abs=2
        )


def test_approx_dwell_percentiles(spark, data):
    orders_by_id = group_by_key(data["pedidos"], itemgetter("pedido_id"))
    samples = defaultdict(list)
    for row in data["historial_estados"]:
        start = instant(row["hora_inicio"])
        end = instant(row["hora_fin"])
        if row["estado"] is not None and start and end and start <= end:
            for store in [
                None,
                *[order["local_id"] for order in orders_by_id[row["pedido_id"]]],
            ]:
                samples[store, row["estado"]].append(
                    (end - start) // timedelta(seconds=1)
                )

    result = index_by_key(
        rows_of(history.approx_dwell_percentiles(spark, data.path)),
        "local_id",
        "estado",
    )
    assert result.keys() == samples.keys()
    for group, seconds in samples.items():
        seconds.sort()
        assert result[group]["samples"] == len(seconds)
        for percentile in (50, 90, 99):
            estimate = result[group][f"p{percentile}_seconds"]
            tolerance = 0.005 * len(seconds) + 1
            min_rank = bisect_left(seconds, estimate) + 1
            max_rank = bisect_right(seconds, estimate)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(seconds)
                <= max_rank + tolerance
            )


def assert_frequent_products(result_df, data):
    line_counts = Counter(
        product for order in data["pedidos"] for product in get_product_ids(order)
    )
    total = line_counts.total()
    reported = {row["producto_id"]: row for row in rows_of(result_df)}
    assert {
        product for product, count in line_counts.items() if count >= 0.0025 * total
    } <= reported.keys()
    for product_id, row in reported.items():
        assert row["total_lines"] == total and line_counts[product_id] >= 0.0015 * total
        assert abs(row["estimated_lines"] - line_counts[product_id]) <= 0.001 * total


def test_approx_frequent_products(spark, data):
    assert_frequent_products(sales.approx_frequent_products(spark, data.path), data)


def test_approx_frequent_products_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    baskets = np.random.default_rng(0).zipf(1.1, size=(2000, 100))
    orders = [
        {"productos": [{"producto_id": str(item)} for item in basket]}
        for basket in baskets
    ]
    data = write_dataset(tmp_path, pedidos=orders)
    assert_frequent_products(sales.approx_frequent_products(spark, data.path), data)


def test_predicts_lead_time_for_every_holdout_order(spark, data):
    orders_by_key = index_by_key(parse_order_timestamps(data), *ORDER_KEY)
    examples_by_is_train = group_by_key(
        (
            {
                **select_fields(row, *ORDER_KEY),
                "actual_minutes": row["tiempo_total_minutos"],
            }
            for key, row in index_by_key(
                data.query(sql.load_statements()["order_lead_times"]), *ORDER_KEY
            ).items()
            if key in orders_by_key and row["tiempo_total_minutos"] in range(1441)
        ),
        lambda row: orders_by_key[row["local_id"], row["pedido_id"]]["created_at"]
        < HOLDOUT_START_TIME,
    )
    prediction_rows = rows_of(predictions.lead_time_prediction(spark, data.path))
    assert all(
        [0 <= row.pop("predicted_minutes") < math.inf for row in prediction_rows]
    )
    train_labels = column(examples_by_is_train[True], "actual_minutes")
    assert_same_rows(
        prediction_rows,
        [
            {**row, "baseline_minutes": train_labels.mean()}
            for row in examples_by_is_train[False]
            if train_labels.size
        ],
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_lead_time_model_outperforms_mean_baseline(spark, datasets, scale):
    prediction_rows = rows_of(
        predictions.lead_time_prediction(spark, datasets(scale).path)
    )
    model_mae, baseline_mae = [
        np.abs(
            column(prediction_rows, name) - column(prediction_rows, "actual_minutes")
        ).mean()
        for name in ("predicted_minutes", "baseline_minutes")
    ]
    assert model_mae <= 0.85 * baseline_mae


def test_scores_failure_risk_for_every_finished_holdout_order(spark, data):
    order_states = set(select_columns(data["historial_estados"], "pedido_id", "estado"))
    finished_orders = [
        {
            **select_fields(order, *ORDER_KEY),
            "failed": (order["pedido_id"], "fallido") in order_states,
        }
        for order in parse_order_timestamps(data)
        if order["created_at"] >= HOLDOUT_START_TIME
        and {(order["pedido_id"], "fallido"), (order["pedido_id"], "recibido")}
        & order_states
    ]
    scored_rows = rows_of(predictions.order_failure_risk(spark, data.path))
    assert all([0 <= row.pop("risk") <= 1 for row in scored_rows])
    assert_same_rows(scored_rows, finished_orders)


def test_failure_risk_meets_auc_threshold_and_is_calibrated(spark, large):
    scored_rows = rows_of(predictions.order_failure_risk(spark, large.path))
    risk = column(scored_rows, "risk")
    failed = column(scored_rows, "failed") == 1
    assert (np.sign(risk[failed, None] - risk[~failed]).mean() + 1) / 2 >= 0.62
    assert risk.mean() == pytest.approx(failed.mean(), abs=0.03)


@pytest.mark.parametrize("ending", ["recibido", "fallido"])
def test_models_handle_single_training_order(spark, tmp_path, ending):
    order_dates = {"early": "2025-04-01", "late": "2025-05-01"}
    data = write_dataset(
        tmp_path,
        pedidos=[
            {
                "local_id": name,
                "pedido_id": name,
                "correo": "a@x.example",
                "created_at": f"{day}T10:00:00",
            }
            for name, day in order_dates.items()
        ],
        historial_estados=[
            {
                "pedido_id": name,
                "estado_id": time_of_day,
                "estado": state,
                "hora_inicio": f"{day}T{time_of_day}",
                "hora_fin": f"{day}T{time_of_day}",
            }
            for name, day in order_dates.items()
            for state, time_of_day in [("procesando", "10:00:00"), (ending, "10:20:00")]
        ],
    )
    assert select_columns(predictions.order_failure_risk(spark, data.path), "risk") == [
        (float(ending == "fallido"),)
    ]
    predicted_minutes = select_columns(
        predictions.lead_time_prediction(spark, data.path), "predicted_minutes"
    )
    assert predicted_minutes == ([(pytest.approx(20),)] if ending == "recibido" else [])
    assert select_columns(
        predictions.customer_segments(spark, data.path), "segment"
    ) == [(0,)]


def test_holdout_labels_do_not_leak_into_failure_risk(spark, odd, tmp_path):
    train_order_ids = {
        order["pedido_id"]
        for order in parse_order_timestamps(odd)
        if order["created_at"] < HOLDOUT_START_TIME
    }
    relabeled_history = [
        (
            {**row, "estado": "fallido"}
            if row["pedido_id"] not in train_order_ids and row["estado"] == "recibido"
            else row
        )
        for row in odd["historial_estados"]
    ]
    relabeled_data = write_dataset(
        tmp_path, pedidos=odd["pedidos"], historial_estados=relabeled_history
    )
    assert_same_rows(
        *[
            predictions.order_failure_risk(spark, dataset.path).drop("failed")
            for dataset in (odd, relabeled_data)
        ]
    )


def test_forecast_covers_every_store_without_future_leakage(spark, data, tmp_path):
    daily_counts = Counter(
        (order["local_id"], order["created_at"].date())
        for order in parse_order_timestamps(data)
    )
    expected = [
        {
            "local_id": store,
            "order_date": FORECAST_START_DATE + timedelta(day_offset),
            "actual_orders": daily_counts[
                store, FORECAST_START_DATE + timedelta(day_offset)
            ],
            "baseline_orders": daily_counts[
                store, date(2025, 5, 5) + timedelta(day_offset % 7)
            ],
        }
        for store in {store for store, day in daily_counts if day < FORECAST_START_DATE}
        for day_offset in range(14)
    ]
    forecast_df = predictions.store_demand_forecast(spark, data.path)
    assert_same_rows(forecast_df.drop("forecast_orders"), expected)
    assert all(
        0 <= value < math.inf
        for (value,) in select_columns(forecast_df, "forecast_orders")
    )

    past_orders = [
        row
        for row in data["pedidos"]
        if (instant(row["created_at"]) or PERIOD_END).date() < FORECAST_START_DATE
    ]
    past_only_forecast_df = predictions.store_demand_forecast(
        spark, write_dataset(tmp_path, pedidos=past_orders).path
    )
    assert_same_rows(
        past_only_forecast_df.drop("actual_orders"), forecast_df.drop("actual_orders")
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, datasets, scale):
    forecast_rows = rows_of(
        predictions.store_demand_forecast(spark, datasets(scale).path)
    )
    model_error, baseline_error = [
        np.linalg.norm(
            column(forecast_rows, name) - column(forecast_rows, "actual_orders")
        )
        for name in ("forecast_orders", "baseline_orders")
    ]
    assert model_error <= 0.9 * baseline_error


def split_purchases(data):
    """Split ``(customer, store, product)`` purchases into train and holdout lists by order time."""
    catalog = index_by_key(data["productos"], "local_id", "producto_id")
    splits = ([], [])
    for order in filter(itemgetter("correo"), parse_order_timestamps(data)):
        keys = [
            (order["local_id"], product_id) for product_id in get_product_ids(order)
        ]
        splits[order["created_at"] >= LOG_START_TIME].extend(
            (order["correo"], *key) for key in keys if key in catalog
        )
    return splits


def test_recommends_five_distinct_products_per_customer(spark, data):
    train_purchases, _ = split_purchases(data)
    sold_products = {purchase[1:] for purchase in train_purchases}
    recommendations_df = predictions.product_recommendations(spark, data.path).orderBy(
        "place"
    )
    by_customer = group_by_key(rows_of(recommendations_df), itemgetter("correo"))
    assert by_customer.keys() == {purchase[0] for purchase in train_purchases}
    for customer_rows in by_customer.values():
        assert [row["place"] for row in customer_rows] == [1, 2, 3, 4, 5][
            : len(sold_products)
        ]
        assert len(
            set(select_columns(customer_rows, "local_id", "producto_id"))
            & sold_products
        ) == len(customer_rows)
        assert (
            np.isfinite(column(customer_rows, "score")).all()
            and (np.diff(column(customer_rows, "score")) <= 0).all()
        )


def test_recommendations_outperform_best_seller_baseline(spark, large):
    train_purchases, holdout_purchases = split_purchases(large)
    recommendations = set(
        select_columns(
            predictions.product_recommendations(spark, large.path),
            "correo",
            "local_id",
            "producto_id",
        )
    )
    best_sellers = dict(
        Counter(sorted(purchase[1:] for purchase in train_purchases)).most_common(5)
    )
    train_customers = {purchase[0] for purchase in train_purchases}
    customers_with_hits = {
        purchase[0] for purchase in holdout_purchases if purchase in recommendations
    }
    assert len(customers_with_hits) >= 2 * len(
        {purchase[0] for purchase in holdout_purchases if purchase[1:] in best_sellers}
        & train_customers
    )


def test_assigns_segment_to_every_customer(spark, data):
    eligible_orders = [
        order
        for order in parse_order_timestamps(data)
        if order["correo"] and order["created_at"] < PERIOD_END
    ]
    expected = [
        {
            "correo": email,
            "recency_days": min(
                PERIOD_END - order["created_at"] for order in customer_orders
            ).days,
            "total_pedidos": len(customer_orders),
            "spend": sum(max(order["costo"] or 0, 0) for order in customer_orders),
        }
        for email, customer_orders in group_by_key(
            eligible_orders, itemgetter("correo")
        ).items()
    ]
    segmented_rows = rows_of(predictions.customer_segments(spark, data.path))
    assert all([row.pop("segment") in range(5) for row in segmented_rows])
    assert_same_rows(segmented_rows, expected)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_segments_have_low_within_cluster_variance(spark, datasets, scale):
    rows = rows_of(predictions.customer_segments(spark, datasets(scale).path))
    features = np.c_[
        column(rows, "recency_days"),
        np.log1p(column(rows, "total_pedidos")),
        np.log1p(column(rows, "spend")),
    ]
    features /= features.std(axis=0)
    clusters = [features[column(rows, "segment") == segment] for segment in range(5)]
    assert all(map(len, clusters))
    assert (
        sum(len(cluster) * cluster.var(axis=0).sum() for cluster in clusters)
        <= 0.35 * features.size
    )
