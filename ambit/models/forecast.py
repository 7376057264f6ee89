"""Next-month popularity forecasting with autoregressive models pooled across products."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ambit.arguments import require_at_least
from ambit.functions.calendar import to_calendar_date, truncate_to_month
from ambit.operators.ranking import with_row_number
from ambit.scratch import checkpointed

# Weight, in training examples, of the naive prior that the last complete month repeats.
_PRIOR_STRENGTH = 5


def forecast_popularity(
    purchases: DataFrame, through: dt.date | None = None, n_lags: int = 6
) -> DataFrame:
    """Return each product's ``predicted_popularity`` and rank (``place``) for the month after ``through``.

    ``through`` is the last date covered by the data and defaults to the latest sale date. Set it
    explicitly if the data may contain future dates; sales after it are not counted.

    The prediction is a weighted sum of the product's buyer counts over the last ``n_lags`` complete
    months, the latest of which is returned as ``last_popularity``. If the data ends mid-month, the
    month-to-date buyer count is an extra feature, whose weight is learned from the same days of earlier
    months. Steady products are best predicted by their average and rising or falling ones by recent
    months, so each ``trend`` has its own weights, fitted by least squares on the history of all products.
    Spark aggregates the normal equations, and only those sums are collected to the driver.
    """
    require_at_least(2, n_lags=n_lags)
    dated_purchases = purchases.where("invoice_ts IS NOT NULL")
    invoice_date = to_calendar_date("invoice_ts")
    cutoff = F.max(invoice_date) if through is None else F.lit(through)
    *date_range, is_month_end = dated_purchases.agg(
        F.min(invoice_date), cutoff, cutoff == F.last_day(cutoff)
    ).first()
    start_date, end_date = (F.lit(bound).cast("date") for bound in date_range)
    next_month = F.add_months(F.trunc(end_date, "month"), 1)
    min_lag = 1 if is_month_end else 2
    lag_cols = [f"lag_{min_lag + lag}" for lag in range(n_lags)]
    max_lag = min_lag + n_lags - 1
    feature_cols = lag_cols if is_month_end else [*lag_cols, "so_far"]

    lagged = _with_lags(
        _count_monthly_buyers(dated_purchases, end_date), max_lag, next_month
    )
    examples = checkpointed(lagged).withColumn("trend", _classify_trend(lag_cols))
    train_start = F.add_months(F.trunc(start_date, "month"), max_lag)
    train_end = F.add_months(next_month, -min_lag)
    weights_by_trend = _fit_lag_weights(
        examples.where(F.col("month_start").between(train_start, train_end)),
        feature_cols,
    )

    prediction = F.col(feature_cols[0])
    for trend, weights in weights_by_trend.items():
        weighted_sum = F.expr(
            " + ".join(
                f"{feature} * {weight!r}D"
                for feature, weight in zip(feature_cols, weights)
            )
        )
        prediction = F.when(F.col("trend") == trend, weighted_sum).otherwise(prediction)
    forecast = examples.where(F.col("month_start") == next_month).select(
        "product_id",
        "month_start",
        "trend",
        F.col(feature_cols[0]).alias("last_popularity"),
        F.round(F.greatest(prediction, F.lit(0.0)), 3).alias("predicted_popularity"),
    )
    return with_row_number(
        forecast, [F.desc("predicted_popularity"), "product_id"], "place", start=1
    )


def _count_monthly_buyers(purchases: DataFrame, end_date: Column) -> DataFrame:
    """Count distinct buyers per product and month, in total and up to ``end_date``'s day of month (``early``)."""
    day = F.when(to_calendar_date("invoice_ts") <= end_date, F.dayofmonth("invoice_ts"))
    by_buyer = purchases.groupBy(
        "product_id",
        truncate_to_month("invoice_ts").alias("month_start"),
        "customer_id",
    )
    return (
        by_buyer.agg(F.min(day).alias("day"))
        .groupBy("product_id", "month_start")
        .agg(
            F.count("day").alias("popularity"),
            F.count_if(F.col("day") <= F.dayofmonth(end_date)).alias("early"),
        )
    )


def _with_lags(counts: DataFrame, n_lags: int, next_month: Column) -> DataFrame:
    """Build ``lag_<n>`` (the buyer count n months earlier) and ``so_far`` (the previous month's ``early`` count).

    Months without sales count as 0.
    """
    exploded = counts.withColumn(
        "lag", F.explode(F.sequence(F.lit(0), F.lit(n_lags + 1)))
    )
    # The extra lag ensures that even long-inactive products get a row for the forecast month.
    target_month = F.when(F.col("lag") > n_lags, next_month).otherwise(
        F.add_months("month_start", "lag")
    )
    return exploded.groupBy("product_id", target_month.alias("month_start")).agg(
        *(
            F.expr(f"sum(IF(lag = {lag}, popularity, 0)) AS lag_{lag}")
            for lag in range(n_lags + 1)
        ),
        F.expr("sum(IF(lag = 1, early, 0)) AS so_far"),
    )


def _build_mean_sql(columns: list[str]) -> str:
    return f"(({' + '.join(columns)}) / {len(columns)})"


def _classify_trend(lag_cols: list[str]) -> Column:
    """Classify the lagged counts as ``steady``, ``rising`` or ``falling``.

    Counts are steady if their variance is at most twice that expected from Poisson noise plus 10% drift.
    """
    mean = _build_mean_sql(lag_cols)
    half = len(lag_cols) // 2
    variance = f"({' + '.join(f'pow({lag} - {mean}, 2)' for lag in lag_cols)}) / {len(lag_cols) - 1}"
    return F.expr(
        f"""CASE WHEN {variance} <= 2 * ({mean} + pow({mean} / 10, 2)) THEN 'steady'
                 WHEN {_build_mean_sql(lag_cols[:half])} > {_build_mean_sql(lag_cols[half:])} THEN 'rising'
                 ELSE 'falling' END"""
    )


def _fit_lag_weights(
    examples: DataFrame, feature_cols: list[str]
) -> dict[str, list[float]]:
    """Fit per-trend regression weights to predict ``lag_0``. Larger counts are noisier, so they are downweighted."""
    sample_weight = f"1 / (1 + {_build_mean_sql(feature_cols)})"
    sums = ", ".join(
        f"sum(importance * {a} * {b})"
        for a in feature_cols
        for b in [*feature_cols, "lag_0"]
    )
    by_trend = (
        examples.withColumn("importance", F.expr(sample_weight))
        .groupBy("trend")
        .agg(F.expr(f"array({sums})"))
    )
    prior = _PRIOR_STRENGTH * np.eye(len(feature_cols))
    weights = {}
    for trend, moments in by_trend.collect():
        moments = np.reshape(moments, (len(feature_cols), -1))
        weights[trend] = np.linalg.solve(
            moments[:, :-1] + prior, moments[:, -1] + prior[0]
        ).tolist()
    return weights
