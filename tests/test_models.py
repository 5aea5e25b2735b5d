"""Models must outperform a baseline on held-out data and handle edge-case and empty input."""

from datetime import date, timedelta
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from sluicebox.jobs import predictions
from sluicebox.jobs.common import load_full_feeds
from sluicebox.models.categories import suggest_categories
from sluicebox.models.demand import forecast_demand
from sluicebox.models.failures import score_failures
from sluicebox.models.recommendations import GLOBAL_POPULARITY_WEIGHT
from sluicebox.plans.feeds import FAILED, ORDERS, PAYMENTS, PRODUCTS, SUCCESS
from sluicebox.plans.star import FeedStar
from sluicebox.session import create_small_df
from tests.compare import expected_result, rows_of
from tests.shops import generate_patterned_feeds, write_archive

SPLIT_DAY = date(2025, 4, 1)
FORECAST_START = date(2025, 6, 3)


@pytest.fixture(scope="module", params=["generated", "patterned"])
def shop(request, data_root, tmp_path_factory):
    if request.param == "generated":
        return str(data_root / "sf0.01")
    return write_archive(
        tmp_path_factory.mktemp("patterned"), generate_patterned_feeds()
    )


def table(data_dir, name) -> pd.DataFrame:
    return expected_result(data_dir, name).to_pandas()


def run(job, spark, data_dir) -> pd.DataFrame:
    return job(spark, data_dir).toArrow().to_pandas()


def altered_star(spark, data_dir, target_feed=None, transform=None) -> FeedStar:
    class AlteredStar(FeedStar):
        def _rows(self, feed):
            return (
                transform(super()._rows(feed))
                if feed == target_feed
                else super()._rows(feed)
            )

    return AlteredStar(load_full_feeds(spark, data_dir))


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_category_predictions_beat_majority_class_baseline(spark, shop):
    products = table(shop, "dim_products")
    result = run(predictions.category_fill, spark, shop)
    train_mask = ~products.category.isin(["unknown", ""]) & (
        products.product_id % 5 != 0
    )
    assert sorted(result.product_id) == sorted(products.product_id[~train_mask])
    assert set(result.predicted_category) <= set(products.category[train_mask])

    held_out = result[result.held_out]
    baseline_accuracy = (
        held_out.category == products.category[train_mask].mode()[0]
    ).mean()
    assert (
        held_out.category == held_out.predicted_category
    ).mean() >= baseline_accuracy + 0.3


def test_failure_scores_beat_payment_method_baseline_and_are_calibrated(spark, shop):
    labeled = table(shop, "dim_payments").query(
        "payment_status in ('SUCCESS', 'FAILED')"
    )
    train_df = labeled[labeled.payment_date.dt.date < SPLIT_DAY]
    scored = run(predictions.payment_failure_model, spark, shop).merge(
        labeled, on="payment_id", validate="1:1"
    )
    assert len(scored) == len(labeled) - len(train_df)
    assert scored.failed.equals(scored.payment_status == FAILED)

    is_failed = train_df.payment_status == FAILED
    baseline = scored.payment_method.map(
        is_failed.groupby(train_df.payment_method).mean()
    ).fillna(is_failed.mean())
    assert (
        area_under_roc(scored.failure_probability, scored.failed)
        >= area_under_roc(baseline, scored.failed) + 0.03
    )
    assert scored.failure_probability.mean() == pytest.approx(
        scored.failed.mean(), abs=0.04
    )


def test_segments_have_correct_rfm_metrics_and_low_inertia(spark, shop):
    orders = table(shop, "fact_orders")
    as_of = date(2025, 7, 1)
    orders_by_customer = orders[orders.order_date < as_of].groupby("customer_id")
    result = (
        run(predictions.customer_segments, spark, shop)
        .set_index("customer_id")
        .sort_index()
    )
    assert result.order_count.to_dict() == orders_by_customer.size().to_dict()
    assert list(result.recency_days) == [
        (as_of - day).days for day in orders_by_customer.order_date.max()
    ]
    assert list(result.spend) == pytest.approx(
        list(orders_by_customer.total_amount.sum()), abs=1e-4
    )

    log_features = np.log1p(
        result[["recency_days", "order_count", "spend"]].clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.segment).mean() >= 0.97
    assert (
        squared_distances[np.arange(len(result)), result.segment].sum()
        <= 0.4 * (scaled_features.to_numpy() ** 2).sum()
    )


def test_forecast_beats_four_week_mean_baseline(spark, shop):
    orders = table(shop, "priced_orders")
    result = run(predictions.demand_forecast, spark, shop)
    history = orders[orders.order_date < FORECAST_START]
    daily_counts = orders.groupby(["category", "order_date"]).size().to_dict()
    assert result.groupby("category").forecast_day.nunique().to_dict() == dict.fromkeys(
        history.category, 28
    )
    assert list(result.actual_orders) == [
        daily_counts.get(key, 0) for key in zip(result.category, result.forecast_day)
    ]

    recent_orders = history[history.order_date >= date(2025, 5, 6)]
    baseline = result.category.map(
        recent_orders.groupby("category").size() / 28
    ).fillna(0)
    assert (result.forecast_orders - result.actual_orders).abs().sum() < (
        baseline - result.actual_orders
    ).abs().sum()


def test_recommendations_beat_popularity_baseline(spark, shop):
    orders = table(shop, "fact_orders")
    train_df = orders[orders.order_date < SPLIT_DAY]
    test_df = orders[orders.order_date >= SPLIT_DAY]
    train_items, test_items = (
        df.groupby("customer_id").product_id.agg(set) for df in (train_df, test_df)
    )
    buyer_counts = train_df.groupby("product_id").customer_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    baseline = train_items.map(
        lambda products: [
            product for product in best_sellers if product not in products
        ][:10]
    )
    result = (
        run(predictions.product_recommendations, spark, shop)
        .groupby("customer_id")
        .product_id.agg(list)
    )

    def count_hits(recommended: pd.Series) -> int:
        return sum(
            not test_items.get(customer, set()).isdisjoint(items)
            for customer, items in recommended.items()
        )

    assert count_hits(result) >= 1.1 * count_hits(baseline)


def test_recommendations_match_brute_force_top_k(large, awkward_archive):
    orders = table(awkward_archive, "priced_orders")
    purchases = orders[orders.order_date < SPLIT_DAY][
        ["customer_id", "product_id", "category"]
    ].drop_duplicates()
    catalogue = purchases.groupby("product_id").agg(
        category=("category", "first"), buyers=("category", "size")
    )
    result = run(
        predictions.product_recommendations, large, awkward_archive
    ).sort_values("rank_no")

    for customer_id, customer_purchases in purchases.groupby("customer_id"):
        affinity = (
            customer_purchases.category.value_counts()
            / purchases.category.value_counts()
        ).fillna(0)
        scores = catalogue.buyers * (
            catalogue.category.map(affinity) + GLOBAL_POPULARITY_WEIGHT / len(purchases)
        )
        scores = scores.drop(customer_purchases.product_id)
        recommended = result[result.customer_id == customer_id]
        assert list(recommended.rank_no) == list(
            range(1, recommended.product_id.nunique() + 1)
        )
        assert list(scores[recommended.product_id]) == pytest.approx(
            list(scores.nlargest(10))
        )


def test_held_out_labels_do_not_leak_into_category_predictions(spark, shop):
    def relabel_held_out(products):
        is_held_out = (col("product_id") % 5 == 0) & ~col("category").isin(
            "unknown", ""
        )
        return products.withColumn(
            "category", when(is_held_out, "changed").otherwise(col("category"))
        )

    original = altered_star(spark, shop)
    relabeled = altered_star(spark, shop, PRODUCTS, relabel_held_out)
    columns = "product_id", "predicted_category"
    assert rows_of(suggest_categories(original), *columns) == rows_of(
        suggest_categories(relabeled), *columns
    )


def test_future_orders_do_not_leak_into_forecast(spark, awkward_archive):
    original = altered_star(spark, awkward_archive)
    truncated = altered_star(
        spark,
        awkward_archive,
        ORDERS,
        lambda df: df.where(col("order_date") < FORECAST_START),
    )
    forecasts = (
        forecast_demand(star, FORECAST_START).drop("actual_orders")
        for star in (original, truncated)
    )
    with_future, without_future = map(rows_of, forecasts)
    assert with_future == without_future
    assert all(0 <= forecast < np.inf for *_, forecast in without_future)


def test_forecast_uses_full_history_and_tolerates_outlier_dates(spark):
    def run_forecast(*ages_in_days):
        rows = [("toys", FORECAST_START - timedelta(days=age)) for age in ages_in_days]
        star = SimpleNamespace(
            orders=lambda *_: create_small_df(
                spark, rows, "category string, order_date date"
            )
        )
        return [orders for *_, orders in rows_of(forecast_demand(star, FORECAST_START))]

    baseline = run_forecast(*range(1, 365))
    assert baseline == pytest.approx([1] * 28)
    assert run_forecast(*range(1, 365), 7 * 70)[0] > baseline[0] + 0.001
    assert run_forecast(*range(1, 365), *[20_000] * 50) == pytest.approx(
        baseline, rel=0.001
    )
    assert min(run_forecast(*range(70, 100))) > 0


def test_scored_payment_labels_do_not_leak_into_failure_scores(large, awkward_archive):
    def mark_failed(payments):
        should_fail = (col("payment_date") >= SPLIT_DAY) & (
            col("payment_status") == SUCCESS
        )
        return payments.withColumn(
            "payment_status", when(should_fail, FAILED).otherwise(col("payment_status"))
        )

    stars = altered_star(large, awkward_archive), altered_star(
        large, awkward_archive, PAYMENTS, mark_failed
    )
    original, relabeled = (
        dict(rows_of(score_failures(star, SPLIT_DAY).drop("failed"))) for star in stars
    )
    assert original == pytest.approx(relabeled, abs=1e-6)
    assert 0 <= min(original.values()) <= max(original.values()) <= 1


def test_predictions_are_null_without_training_data(spark, awkward_archive):
    star = altered_star(spark, awkward_archive)
    assert set(
        rows_of(score_failures(star, date(2000, 1, 1)), "failure_probability")
    ) == {(None,)}
    assert set(
        rows_of(suggest_categories(star, hold_out_every=1), "predicted_category")
    ) == {(None,)}


@pytest.mark.parametrize(
    "name",
    [
        "category_fill",
        "payment_failure_model",
        "customer_segments",
        "demand_forecast",
        "product_recommendations",
    ],
)
def test_empty_feeds_produce_no_rows(spark, empty_archive, name):
    assert getattr(predictions, name)(spark, empty_archive).count() == 0
