"""Test customer lifetime value against reference formulas and simulated data, and cross-sell on large baskets."""

import math
from datetime import date
from pathlib import Path

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    pos_row,
    product_row,
    to_pandas,
    sql,
    write_tables,
)
from tillwise.operators import baskets, lifetime
from tillwise.queries import rfm, trends
from tillwise.queries.sql_parts import PRICED_LINES_CTE
from tillwise.session import create_local_frame
from tillwise.sources.tables import load

PURCHASE_HISTORIES_SQL = f"""
WITH {PRICED_LINES_CTE}
SELECT customer_id, count(DISTINCT purchase_time) AS frequency, sum(quantity * price) AS monetary_value,
    epoch(max(purchase_time) - min(purchase_time)) / 86400 AS active,
    epoch(TIMESTAMP '2025-01-01' - min(purchase_time)) / 86400 AS observed
FROM pairs WHERE purchase_time < '2025-01-01' GROUP BY ALL ORDER BY ALL
"""


def mean_log_likelihood(parameters, x, active_days, observed_days):
    (r, alpha, a, b), lgamma = parameters, np.vectorize(math.lgamma)
    common_term = (
        lgamma(r + x)
        - lgamma(r)
        + r * np.log(alpha)
        + lgamma(a + b)
        + lgamma(b + x)
        - lgamma(b)
        - lgamma(a + b + x)
    )
    churn_term = np.where(
        x > 0,
        np.log(a / (b + np.maximum(x - 1, 0))) - (r + x) * np.log(alpha + active_days),
        -np.inf,
    )
    return np.mean(
        common_term + np.logaddexp(-(r + x) * np.log(alpha + observed_days), churn_term)
    )


def test_random_search_does_not_improve_fitted_likelihood(spark, data_dir):
    result_df = rfm.customer_lifetime_value(spark, data_dir).orderBy("customer_id")
    expected = sql(data_dir, PURCHASE_HISTORIES_SQL)
    assert_same_rows(result_df.select(result_df.columns[:3]), expected.select(range(3)))
    result_pdf = to_pandas(result_df)
    expected_pdf = expected.to_pandas()
    history = (
        expected_pdf.frequency.to_numpy() - 1,
        expected_pdf.active.to_numpy(),
        expected_pdf.observed.to_numpy(),
    )
    [fitted_params] = result_pdf[list(lifetime.PARAMETERS)].drop_duplicates().to_numpy()

    rng = np.random.default_rng(0)
    best_log_likelihood = -np.inf
    log_params = np.zeros(4)
    for scale in np.geomspace(3, 0.01, 1500):
        candidate = np.clip(log_params + rng.normal(0, scale, 4), -30, 14)
        if (
            log_likelihood := mean_log_likelihood(np.exp(candidate), *history)
        ) > best_log_likelihood:
            best_log_likelihood = log_likelihood
            log_params = candidate
    assert mean_log_likelihood(fitted_params, *history) >= best_log_likelihood - 1e-4
    spend = (
        result_pdf.expected_visits
        * result_pdf.monetary_value.astype(float)
        / result_pdf.frequency
    )
    np.testing.assert_allclose(result_pdf.expected_spend, spend)
    assert (
        result_pdf.p_alive.between(0, 1).all()
        and (result_pdf.expected_visits >= 0).all()
    )


@pytest.mark.parametrize(
    "parameters",
    [(0.24, 30, 0.79, 2.4), (2, 90, 1e-5, 0.02), (0.9, 20, 40, 3000), (5, 9, 3, 0.1)],
)
def test_forecasts_match_hypergeometric_series(parameters):
    r, alpha, a, b = parameters
    x, active_days, observed_days = np.array(
        [(0, 0, 1), (0, 0, 700), (1, 3, 400), (7, 300, 320), (60, 720, 730)],
        dtype=float,
    ).T
    z = 365 / (alpha + observed_days + 365)
    k = np.arange(20_000)[:, None]
    ratios = (r + x + k) * (b + x + k) / (a + b + x - 1 + k) / (k + 1) * z
    series = 1 + np.cumprod(ratios, axis=0).sum(axis=0)
    p_alive = 1 / (
        1
        + (x > 0)
        * a
        / (b + x - 1)
        * ((alpha + observed_days) / (alpha + active_days)) ** (r + x)
    )
    visits = p_alive * (a + b + x - 1) / (a - 1) * (1 - (1 - z) ** (r + x) * series)
    np.testing.assert_allclose(
        lifetime.forecast(np.array(parameters), x, active_days, observed_days, 365),
        [p_alive, visits],
        1e-4,
    )


def test_forecast_for_extreme_frequency_customer_follows_observed_rate():
    p_alive, visits = lifetime.forecast(
        np.array([1, 20, 1e-6, 5]), *np.array([[1e8], [730], [730]]), 365
    )
    assert (p_alive[0], visits[0]) == pytest.approx(
        (1, 365 * 1e8 / (20 + 730)), rel=1e-5
    )


def test_fit_recovers_parameters_from_simulated_customers(spark):
    rng, rows = np.random.default_rng(0), []
    purchase_rates = rng.gamma(0.8, 1 / 20, 8000)
    churn_probs = rng.beta(0.7, 4, 8000)
    for purchase_rate, churn_prob, observed_days in zip(
        purchase_rates, churn_probs, np.linspace(30, 700, 8000)
    ):
        times = np.cumsum(
            rng.exponential(1 / purchase_rate, min(rng.geometric(churn_prob), 2000))
        )
        rows.append(
            (
                int((times < observed_days).sum()),
                times[times < observed_days].max(initial=0),
                observed_days,
            )
        )
    customers_df = create_local_frame(
        spark, rows, "repeats bigint, active_days double, observed_days double"
    )
    np.testing.assert_allclose(
        lifetime.fit_parameters(customers_df), [0.8, 20, 0.7, 4], rtol=0.15
    )


def test_cross_sell_matches_sql_when_all_baskets_are_treated_as_large(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(baskets, "LARGE_BASKET", 1)
    assert_same_rows(
        trends.segment_cross_sell(spark, data_dir),
        sql(data_dir, trends.SEGMENT_CROSS_SELL_SQL),
    )


def test_large_basket_is_counted_without_generating_all_pairs(spark, tmp_path):
    codes = [f"c{i}" for i in range(40_000)]
    pos = [
        pos_row(0, code, 1, f"2000-01-0{day}") for code in codes for day in range(1, 5)
    ]
    pos += [pos_row(1 + i // 2, code, 1, "2024-01-01") for i, code in enumerate(codes)]
    data_dir = write_tables(
        tmp_path,
        pos=pos,
        product=[product_row(code, "1") for code in codes],
        segment_history=[],
    )
    pair_counts_df = (
        trends.segment_cross_sell(spark, data_dir)
        .groupBy("cluster", "baskets", "confidence")
        .count()
    )
    assert_same_rows(pair_counts_df, [(None, 5, 1.0, len(codes))])
