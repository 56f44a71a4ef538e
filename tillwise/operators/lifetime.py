"""Customer lifetime value under the BG/NBD model (Fader, Hardie and Lee, 2005).

An active customer buys at a constant rate and may churn permanently after each repeat purchase. Across customers,
the rate follows a gamma distribution (r, alpha) and the churn probability a beta distribution (a, b). The model is
fitted with Newton's method in log-parameter space, with Spark summing each log-likelihood over all customers.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from tillwise.functions.dates import ANALYSIS_DATE, TimestampLike, as_timestamp_ntz
from tillwise.operators import rfm
from tillwise.sources.scratch import materialise

PARAMETERS = ("r", "alpha", "a", "b")

# Repeat purchase count, days from first to last purchase, and days from first purchase to the analysis date.
_HISTORY_COLUMNS = ("repeats", "active_days", "observed_days")
_LOG_BOUNDS = -30, 14
_STARTS, _MAX_STEPS, _LEAST_GAIN = 3, 200, 1e-6
_FINITE_DIFFERENCE_STEP = 0.01
_AXES = np.eye(len(PARAMETERS))
_DIRECTIONS = np.vstack(
    [_AXES, [axis_i + axis_j for axis_i, axis_j in itertools.combinations(_AXES, 2)]]
)
_STEP_LIMITS = (0.02, 0.2, 1, 3)
_STEP_SCALES = (0.5, 1, 2.5)
_QUADRATURE_STEP = 0.08


def predict_lifetime_value(
    pos: DataFrame,
    product: DataFrame,
    at: TimestampLike = ANALYSIS_DATE,
    days: float = 365,
) -> DataFrame:
    """Predict each customer's ``p_alive`` and expected visits and spend over ``days``, from purchases before ``at``."""
    purchase_time = col("purchase_time")
    first_purchase = col("first_purchase")
    lines = rfm.repartition_by_visit(
        rfm.valued_lines(pos.filter(purchase_time < as_timestamp_ntz(at)), product)
    )
    totals = lines.groupBy("customer_id").agg(
        F.min(purchase_time).alias("first_purchase"),
        rfm.last_purchase(),
        rfm.purchase_frequency(),
        rfm.monetary_value(lines),
    )
    history_exprs = (
        col("frequency") - 1,
        _interval_to_days(col("last_purchase_date") - first_purchase),
        _interval_to_days(as_timestamp_ntz(at) - first_purchase),
    )
    customers = materialise(
        totals.withColumns(dict(zip(_HISTORY_COLUMNS, history_exprs)))
    )
    parameters = fit_parameters(customers)

    @arrow_udf("p_alive double, expected_visits double")
    def forecast_udf(
        repeats: pa.Array, active_days: pa.Array, observed_days: pa.Array
    ) -> pa.Array:
        predictions = forecast(
            parameters,
            repeats.to_numpy(),
            active_days.to_numpy(),
            observed_days.to_numpy(),
            days,
        )
        return pa.StructArray.from_arrays(predictions, ["p_alive", "expected_visits"])

    expected_spend = (
        col("outlook.expected_visits") * col("monetary_value") / col("frequency")
    )
    return customers.withColumn("outlook", forecast_udf(*_HISTORY_COLUMNS)).select(
        "customer_id",
        "frequency",
        "monetary_value",
        "outlook.*",
        expected_spend.alias("expected_spend"),
        *(
            lit(value).alias(name)
            for name, value in zip(PARAMETERS, parameters.tolist())
        ),
    )


def fit_parameters(customers: DataFrame) -> np.ndarray:
    """Fit r, alpha, a and b by maximum likelihood, with starts from a coarse grid search optimised in shared passes."""
    customers = customers.select(*_HISTORY_COLUMNS)
    num_customers, total_repeats, total_observed_days = customers.agg(
        F.count("*"), F.sum("repeats"), F.sum("observed_days")
    ).first()
    if not num_customers:
        return np.ones(len(PARAMETERS))

    def compute_mean_log_likelihoods(log_parameters: np.ndarray) -> np.ndarray:
        totals = _sum_log_likelihoods(
            customers, np.exp(log_parameters).reshape(-1, len(PARAMETERS))
        )
        return totals.reshape(log_parameters.shape[:-1]) / num_customers

    mean_interval = total_observed_days / max(total_repeats, 1)
    grid_values = itertools.product(
        np.geomspace(0.5, 200, _STARTS), (0.2, 1, 5), (0.01, 0.3, 1), (0.003, 0.05, 1)
    )
    grid = np.log(
        [
            (r, r * mean_interval * interval_scale, churn_odds * b, b)
            for b, r, interval_scale, churn_odds in grid_values
        ]
    )
    grid = grid.reshape(_STARTS, -1, len(PARAMETERS))
    points, scores = _select_best_candidates(grid, compute_mean_log_likelihoods(grid))
    active_starts = np.arange(_STARTS)
    for _ in range(_MAX_STEPS):
        perturbed_scores = compute_mean_log_likelihoods(
            points[active_starts, None, None]
            + _FINITE_DIFFERENCE_STEP * np.stack([_DIRECTIONS, -_DIRECTIONS])
        )
        steps = [
            _compute_newton_steps(*(perturbed - score))
            for perturbed, score in zip(perturbed_scores, scores[active_starts])
        ]
        candidates = np.clip(points[active_starts, None] + steps, *_LOG_BOUNDS)
        new_points, new_scores = _select_best_candidates(
            candidates, compute_mean_log_likelihoods(candidates)
        )
        improved = new_scores - scores[active_starts] > _LEAST_GAIN
        active_starts = active_starts[improved]
        points[active_starts], scores[active_starts] = (
            new_points[improved],
            new_scores[improved],
        )
        if not len(active_starts):
            break
    return np.exp(points[scores.argmax()])


def compute_log_likelihoods(
    parameters: np.ndarray,
    repeats: np.ndarray,
    active_days: np.ndarray,
    observed_days: np.ndarray,
) -> list:
    """Return the log-likelihood summed over customers for each row of ``parameters``."""
    repeat_counts = list(
        zip(*(values.tolist() for values in np.unique(repeats, return_counts=True)))
    )
    totals = []
    for r, alpha, a, b in parameters.tolist():
        mixing_term = sum(
            count
            * (
                _log_rising_factorial(r, x)
                + _log_rising_factorial(b, x)
                - _log_rising_factorial(a + b, x)
            )
            for x, count in repeat_counts
        )
        alive_term = -r * np.log1p(observed_days / alpha) - repeats * np.log(
            alpha + observed_days
        )
        churn_term = np.logaddexp(
            0, _churn_log_odds((r, alpha, a, b), repeats, active_days, observed_days)
        )
        totals.append(mixing_term + alive_term.sum() + churn_term.sum())
    return totals


def forecast(
    parameters: np.ndarray,
    repeats: np.ndarray,
    active_days: np.ndarray,
    observed_days: np.ndarray,
    days: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each customer's probability of being active and expected purchases over the next ``days``.

    The usual hypergeometric series overflows for very frequent buyers such as house cards. Instead, integrate expected
    purchases over the churn probability's posterior, using the trapezoid rule on a sinh-spaced log-odds grid.
    """
    r, alpha, a, b = parameters
    p_alive = np.exp(
        -np.logaddexp(
            0, _churn_log_odds(parameters, repeats, active_days, observed_days)
        )
    )
    posterior_b = b + repeats
    centre = np.log((a + 1) / (posterior_b + 1))
    width = np.sqrt(1 / (a + 1) + 1 / (posterior_b + 1))
    log_weight_offset = a * np.log1p(posterior_b / a) + posterior_b * np.log1p(
        a / posterior_b
    )
    grid_limit = math.asinh(60 / min(a, b, 1))
    weighted_sum = total_weight = 0
    for node in np.arange(-grid_limit, grid_limit, _QUADRATURE_STEP):
        log_odds = centre + width * math.sinh(node)
        log_p_churn = -np.logaddexp(0, -log_odds)
        log_p_retain = -np.logaddexp(0, log_odds)
        weight = math.cosh(node) * np.exp(
            a * log_p_churn + posterior_b * log_p_retain + log_weight_offset
        )
        p_churn = np.exp(np.maximum(log_p_churn, -200))
        weighted_sum -= (
            weight
            * np.expm1(
                -(r + repeats) * np.log1p(p_churn * days / (alpha + observed_days))
            )
            / p_churn
        )
        total_weight += weight
    return p_alive, p_alive * weighted_sum / total_weight


def _sum_log_likelihoods(customers: DataFrame, parameters: np.ndarray) -> np.ndarray:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(parameters))
        for batch in batches:
            totals += compute_log_likelihoods(
                parameters, *(column.to_numpy() for column in batch.columns)
            )
        yield pa.record_batch({"trial": np.arange(len(totals)), "total": totals})

    sums = (
        customers.mapInArrow(sum_partition, "trial long, total double")
        .groupBy("trial")
        .sum("total")
    )
    return np.array([total for _, total in sorted(sums.collect())])


def _compute_newton_steps(
    forward_deltas: np.ndarray, backward_deltas: np.ndarray
) -> list[np.ndarray]:
    """Return Newton ascent steps of several sizes, using central finite differences of the log-likelihood."""
    num_params = len(PARAMETERS)
    gradient = (forward_deltas - backward_deltas)[:num_params] / (
        2 * _FINITE_DIFFERENCE_STEP
    )
    curvatures = (forward_deltas + backward_deltas) / _FINITE_DIFFERENCE_STEP**2
    hessian = np.diag(curvatures[:num_params])
    for (i, j), curvature in zip(
        itertools.combinations(range(num_params), 2), curvatures[num_params:]
    ):
        hessian[i, j] = hessian[j, i] = (curvature - curvatures[i] - curvatures[j]) / 2
    eigenvalues, eigenvectors = np.linalg.eigh(hessian)
    eigenbasis_step = eigenvectors.T @ gradient / (np.abs(eigenvalues) + 1e-12)
    return [
        eigenvectors @ np.clip(scale * eigenbasis_step, -limit, limit)
        for limit in _STEP_LIMITS
        for scale in _STEP_SCALES
    ]


def _select_best_candidates(
    candidates: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return candidates[np.arange(len(candidates)), scores.argmax(axis=1)], scores.max(
        axis=1
    )


def _churn_log_odds(
    parameters: np.ndarray | tuple,
    repeats: np.ndarray,
    active_days: np.ndarray,
    observed_days: np.ndarray,
) -> np.ndarray:
    r, alpha, a, b = parameters
    inactivity_term = (r + repeats) * np.log1p(
        (observed_days - active_days) / (alpha + active_days)
    )
    return np.where(
        repeats > 0,
        np.log(a / (b + np.maximum(repeats - 1, 0))) + inactivity_term,
        -np.inf,
    )


def _log_rising_factorial(start: float, num_terms: int) -> float:
    return math.lgamma(start + num_terms) - math.lgamma(start)


def _interval_to_days(interval: Column) -> Column:
    return interval.cast("decimal(20,6)").cast("double") / 86_400
