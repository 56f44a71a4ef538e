"""Repurchase propensity model trained on customers' purchase history."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    log1p,
    make_ym_interval,
    sqrt,
    struct,
    when,
)

from tillwise.functions.dates import TimestampLike, as_timestamp_ntz, recency_days
from tillwise.functions.distance import sum_columns
from tillwise.operators import rfm
from tillwise.sources.scratch import cached, materialise

_L2_PENALTY = 1e-3
_DIGITS = 6


def predict_repurchase_probability(
    pos: DataFrame, product: DataFrame, at: TimestampLike, months: int = 3
) -> DataFrame:
    """Return each customer's RFM as of ``at`` and the ``probability`` of a purchase in the next ``months``.

    A logistic regression is trained on the preceding period of that length, using features as of its start, and
    then applied to the current features. Only sales before ``at`` are read, in a single scan.
    """
    scoring_cutoff = as_timestamp_ntz(at)
    training_cutoff = scoring_cutoff - make_ym_interval(months=lit(months))
    lines = rfm.repartition_by_visit(
        rfm.valued_lines(pos.filter(col("purchase_time") < scoring_cutoff), product)
    )
    visits = lines.groupBy("customer_id", "purchase_time").agg(
        rfm.monetary_value(lines)
    )
    customers = materialise(
        visits.groupBy("customer_id").agg(
            _aggregate_features_before(visits, scoring_cutoff).alias("now"),
            _aggregate_features_before(visits, training_cutoff).alias("then"),
        )
    )

    label = (col("now.frequency") > col("then.frequency")).cast("double").alias("label")
    intercept, coefficients = _fit_logistic_regression(
        customers.filter(col("then.frequency") > 0).select(
            label, *_log_scale_features("then")
        )
    )
    log_odds = sum_columns(
        [
            lit(intercept),
            *(
                feature * coefficient
                for feature, coefficient in zip(
                    _log_scale_features("now"), coefficients
                )
            ),
        ]
    )
    return customers.select(
        "customer_id",
        *(f"now.{name}" for name in rfm.FEATURES),
        (1 / (1 + exp(-log_odds))).alias("probability"),
    )


def _aggregate_features_before(visits: DataFrame, at: Column) -> Column:
    """Return an aggregate expression for the RFM features and tenure in days, from visits before ``at``."""
    is_before_cutoff = col("purchase_time") < at
    purchase_time = when(is_before_cutoff, col("purchase_time"))
    return struct(
        recency_days(F.max(purchase_time), at).alias("recency_days"),
        count(purchase_time).alias("frequency"),
        rfm.sum_money(visits, when(is_before_cutoff, col("monetary_value"))).alias(
            "monetary_value"
        ),
        recency_days(F.min(purchase_time), at).alias("tenure_days"),
    )


def _log_scale_features(struct_column: str) -> list[Column]:
    """Return the model features, log-scaled so outliers such as house cards and trade buyers do not dominate."""
    features = col(struct_column)
    return [
        log1p(features["recency_days"]).alias("log_recency"),
        sqrt(features["recency_days"]).alias("root_recency"),
        log(features["frequency"]).alias("log_frequency"),
        log1p(greatest(features["monetary_value"].cast("double"), lit(0.0))).alias(
            "log_spend"
        ),
        log1p(features["tenure_days"]).alias("log_tenure"),
    ]


def _fit_logistic_regression(examples: DataFrame) -> tuple[float, list[float]]:
    """Return the fitted intercept and coefficients. If all labels are equal, fit only a smoothed intercept."""
    feature_columns = [name for name in examples.columns if name != "label"]
    assembled = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(examples)
    with cached(assembled.select("label", "features")) as training:
        num_examples, num_positives = training.agg(
            count("*"), count_if(col("label") > 0)
        ).first()
        if num_positives in (0, num_examples):
            return (
                math.log((num_positives + 0.5) / (num_examples - num_positives + 0.5)),
                [],
            )
        model = GeneralizedLinearRegression(
            family="binomial", regParam=_L2_PENALTY, tol=1e-4
        ).fit(training)
    # Round for reproducibility: the trailing digits depend on floating-point summation order.
    return (
        round(model.intercept, _DIGITS),
        model.coefficients.toArray().round(_DIGITS).tolist(),
    )
