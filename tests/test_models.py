"""Test that models recover synthetic structure and beat simple baselines on held-out data."""

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ambit.models.forecast import forecast_popularity
from ambit.models.kmeans import fit_kmeans, fit_trimmed_kmeans
from ambit.models.prototypes import fit_classifier, fit_outlier_model
from ambit.models.recommend import recommend_products
from ambit.models.tastes import cluster_by_preference
from ambit.operators.retail.trends import monthly_popularity
from ambit.plans.inputs import all_purchases
from tests.support import (
    TINY_LIMITS,
    point_table,
    collect_sorted,
    session_settings,
    table,
)

PURCHASE_SCHEMA = "product_id string, customer_id bigint"


def make_clustered_purchases(n_groups=4, n_customers=400):
    """Generate purchases where each customer buys "bag" and 6 of their preference group's 12 products."""
    rng = random.Random(1)
    return [
        (product, customer)
        for customer in range(n_customers)
        for product in [
            "bag",
            *(f"{customer % n_groups}-{n}" for n in rng.sample(range(12), 6)),
        ]
    ]


def test_trimmed_kmeans_ignores_outliers(spark):
    model = fit_trimmed_kmeans(
        point_table(spark, [0, 1, 2, 100, 102, 5000, -7000]), k=2, z=2
    )
    assert sorted(model.coords.ravel()) == [1.0, 101.0] and model.cost == 4.0


def test_trimmed_kmeans_finds_distant_cluster_missing_from_sample(spark):
    points = [*np.linspace(0, 1, 3000), 1e6, 1e6 + 2]
    model = fit_trimmed_kmeans(point_table(spark, points), k=3, z=1, start_rows=20)
    assert model.coords.max() >= 1e6 and model.cost < 100


def test_kmeans_centroids_use_all_rows_even_if_sample_is_within_tolerance(
    spark, any_plan
):
    clusters = np.random.default_rng(1).integers(0, 100, (2, 3000)) + [[0], [1000]]
    model = fit_kmeans(point_table(spark, clusters.ravel()), k=2, tolerance=0.5)
    assert sorted(model.coords.ravel()) == clusters.mean(axis=1).tolist()


def test_classifier_majority_vote_overrides_noisy_label(spark):
    labels = F.get(F.lit(["low", "low", "high", "high", "high"]), "point_id")
    classifier = fit_classifier(
        point_table(spark, [0, 1, 2, 50, 51]).withColumn("label", labels), 2
    )
    predictions = classifier.predict(point_table(spark, [2, 40]))
    assert collect_sorted(predictions, "point_id", "predicted") == [
        (0, "low"),
        (1, "high"),
    ]


def test_models_handle_empty_training_set(spark):
    empty_df = point_table(spark, []).withColumn("label", F.lit("a"))
    points = point_table(spark, [1])
    assert collect_sorted(
        fit_classifier(empty_df, 5).predict(points), "prototype", "predicted"
    ) == [(None, None)]
    assert collect_sorted(fit_outlier_model(empty_df, 5).score(points), "score") == [
        (0.0,)
    ]


def test_recommendations_match_preference_group_and_exclude_purchased_products(
    spark, any_plan
):
    pairs = make_clustered_purchases(n_customers=120)
    all_but_one_pairs = [
        (product, -1) for product in {product for product, _ in pairs} - {"2-5"}
    ]

    actual = collect_sorted(
        recommend_products(table(spark, pairs + all_but_one_pairs, PURCHASE_SCHEMA), 3),
        "customer_id",
        "product_id",
    )

    assert actual[0] == (-1, "2-5") and Counter(
        customer for customer, _ in actual[1:]
    ) == dict.fromkeys(range(120), 3)
    for customer, product in actual[1:]:
        assert (
            product.startswith(f"{customer % 4}-") and (product, customer) not in pairs
        )


def test_preference_clustering_recovers_synthetic_groups(spark):
    mixed_group_pairs = [(f"{group}-{n}", 1000) for group in (0, 1) for n in range(6)]
    pairs = table(
        spark,
        [*make_clustered_purchases(), *mixed_group_pairs, ("curio", 1001)],
        PURCHASE_SCHEMA,
    )

    actual = collect_sorted(
        cluster_by_preference(pairs, k=4, z=2),
        "customer_id",
        "center_rank",
        "is_outlier",
    )

    assert [customer for customer, _, is_outlier in actual if is_outlier] == [
        1000,
        1001,
    ]
    matches = {(customer % 4, rank) for customer, rank, _ in actual[:400]}
    assert len(matches) == len({rank for _, rank in matches}) == 4


def test_preference_clustering_separates_long_tail_groups_regardless_of_limits(spark):
    rng = random.Random(2)
    # All 600 products in the first group are more popular than the 200 in each of the other groups.
    groups = [
        (range(0, 600), 600, 30),
        (range(600, 900), 200, 6),
        (range(900, 1200), 200, 6),
    ]
    pairs = [
        (f"{group}-{product}", customer)
        for group, (customers, n_products, basket_size) in enumerate(groups)
        for customer in customers
        for product in rng.sample(range(n_products), basket_size)
    ]
    actual = collect_sorted(
        cluster_by_preference(table(spark, pairs, PURCHASE_SCHEMA), k=3, z=10)
    )
    with session_settings(spark, TINY_LIMITS | {"spark.ambit.task_rows": "2000"}):
        assert (
            collect_sorted(
                cluster_by_preference(table(spark, pairs, PURCHASE_SCHEMA), k=3, z=10)
            )
            == actual
        )

    majority_counts = dict(
        Counter(actual[n][1] for n in customers).most_common(1)[0]
        for customers, *_ in groups
    )
    assert len(majority_counts) == 3 and sum(majority_counts.values()) >= 0.98 * 1200


@pytest.mark.parametrize("last_day", [2, 5, 31])
def test_forecast_learns_linear_growth_regardless_of_cutoff_day(spark, last_day):
    sales = [
        (f"p{step}", customer, dt.datetime(2024, month, 1 + customer % 10))
        for step in range(1, 9)
        for month in range(1, 13)
        for customer in range(500 - 50 * step + 10 * step * month)
        if month < 12 or customer % 10 < last_day
    ]
    sales_df = table(
        spark,
        [*sales, ("p1", 0, dt.datetime(2090, 1, 1))],
        f"{PURCHASE_SCHEMA}, invoice_ts timestamp_ntz",
    )

    forecast = forecast_popularity(sales_df, through=dt.date(2024, 12, last_day))

    assert collect_sorted(
        forecast, "product_id", "month_start", "predicted_popularity"
    ) == [
        (f"p{step}", dt.date(2025, 1, 1), pytest.approx(500 + 80 * step, rel=0.01))
        for step in range(1, 9)
    ]


def test_forecast_beats_last_month_baseline_in_rolling_backtest(spark, data_root):
    purchases_df = all_purchases(spark, str(data_root / "sf0.1"))

    def compute_relative_mae(cutoff):
        forecast = forecast_popularity(
            purchases_df.where(f"invoice_ts < TIMESTAMP_NTZ '2024-{cutoff} 00:00:00'")
        )
        evaluation_df = forecast.join(
            monthly_popularity(purchases_df), ["product_id", "month_start"], "left"
        ).fillna(0)
        ratio_expr = "avg(abs(predicted_popularity - popularity)) / avg(abs(last_popularity - popularity))"
        return evaluation_df.selectExpr(ratio_expr).first()[0]

    errors = {
        cutoff: compute_relative_mae(cutoff)
        for cutoff in ("09-01", "10-01", "11-01", "11-06", "12-01")
    }
    assert max(errors.values()) < 1 and errors["12-01"] < 0.95, errors
