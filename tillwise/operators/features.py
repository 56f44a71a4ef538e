"""Feature preparation and validation for customer clustering."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    forall,
    inline,
    lit,
    map_from_arrays,
    max_by,
    percentile_approx,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwise.functions.distance import sum_columns
from tillwise.functions.numbers import exact_variance, is_finite_number
from tillwise.operators.rfm import FEATURES

PERCENTILES = (1, 20, 40, 50, 60, 80, 99)


def _is_valid_feature(df: DataFrame, feature: str) -> Column:
    return is_finite_number(col(feature), df.schema[feature].dataType)


def _is_complete_row(df: DataFrame, features: Sequence[str]) -> Column:
    return reduce(
        operator.and_, (_is_valid_feature(df, feature) for feature in features)
    )


def coerce_numeric(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Cast the features to double, replacing non-numeric and non-finite values with null."""
    return df.withColumns(
        {
            name: when(_is_valid_feature(df, name), col(name).try_cast("double"))
            for name in features
        }
    )


def drop_incomplete(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the rows in which every feature is a finite number, unchanged. The customer id is not checked."""
    return df.filter(_is_complete_row(df, features))


def filter_incomplete_rows(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return the rows that :func:`drop_incomplete` drops, unchanged."""
    return df.filter(~_is_complete_row(df, features))


def prepare_points(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return the complete rows with their features cast to unscaled doubles, ready for clustering."""
    return drop_incomplete(df, features).withColumns(
        {name: col(name).try_cast("double") for name in features}
    )


def prepare_vectors(df: DataFrame, column: str, width: int) -> DataFrame:
    """Keep the rows whose array has exactly ``width`` elements, all finite, and cast it to ``array<double>``."""
    element_type = df.schema[column].dataType.elementType
    is_valid = (size(column) == width) & forall(
        column, lambda element: is_finite_number(element, element_type)
    )
    return df.filter(is_valid).withColumn(column, col(column).cast("array<double>"))


def assemble_features(
    points: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Assemble the features into an array column named ``point``. A single array column is used directly."""
    is_array = points.schema[features[0]].dataType.typeName() == "array"
    return points.withColumn(
        "point",
        (col(features[0]) if is_array else array(*features)).cast("array<double>"),
    )


def standardise(
    points: DataFrame, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, list[str]]:
    """Add each feature's z-score (0 for a constant feature). Return the DataFrame and the new column names."""
    moments = points.agg(
        *(array(avg(name), sqrt(exact_variance(name))) for name in features)
    ).first()
    z_scores = {
        f"{name}_z": (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(features, moments, strict=True)
    }
    return points.withColumns(z_scores), list(z_scores)


def profile_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return each feature's valid, null and invalid counts, summary statistics, and share of total variance.

    A share near 1 means that the feature dominates unscaled distances.
    """
    flagged = df.withColumns(
        {f"_missing_{name}": col(name).isNull() for name in features}
    )
    profiles = coerce_numeric(flagged, features).agg(
        *(
            struct(
                lit(name).alias("feature"),
                count(name).alias("usable"),
                count_if(f"_missing_{name}").alias("missing"),
                count_if(col(name).isNull() & ~col(f"_missing_{name}")).alias(
                    "unreadable"
                ),
                F.min(name).alias("min_value"),
                F.max(name).alias("max_value"),
                avg(name).alias("mean_value"),
                exact_variance(name).alias("variance"),
            ).alias(name)
            for name in features
        )
    )
    total_variance = sum_columns(
        coalesce(col(name)["variance"], lit(0.0)) for name in features
    )
    return (
        profiles.select(inline(array(*features)), total_variance.alias("total"))
        .withColumn("variance_share", try_divide("variance", "total"))
        .drop("total")
    )


def estimate_quantiles(
    points: DataFrame,
    by: Sequence[str],
    features: Sequence[str] = FEATURES,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles per group and feature. Each is an observed value with rank error <= ``1 / accuracy``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = points.groupBy(*by).agg(
        count("*").alias("points"),
        *(
            percentile_approx(name, probabilities, accuracy).alias(name)
            for name in features
        ),
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "values")).alias(
        "pct", "quantile_value"
    )
    return (
        quantiles.unpivot([*by, "points"], list(features), "feature", "values")
        .select("*", by_percentile)
        .select(*by, "feature", "pct", "points", "quantile_value")
    )


def get_latest_rows(points: DataFrame) -> DataFrame:
    """Return the latest row for each customer and the number of rows it replaces.

    Ties on ``analysis_date`` are broken by highest spend, then highest frequency, then most recent purchase.
    """
    sort_key = struct(
        "analysis_date", "monetary_value", "frequency", -col("recency_days")
    )
    return (
        points.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            max_by(struct("analysis_date", *FEATURES), sort_key).alias("newest"),
            (count("*") - 1).alias("rows_replaced"),
        )
        .select("customer_id", "newest.*", "rows_replaced")
    )
