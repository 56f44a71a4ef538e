"""Tests for feature parsing, scaling and profiling, and for segment naming."""

import numpy as np
import pytest

from tests.awkward import INVALID_NUMBERS, VALID_NUMBERS
from tests.support import assert_same_rows, to_tuples, sql
from tillwise.functions.naming import (
    HIGH_VALUE,
    INACTIVE,
    REGULAR,
    Thresholds,
    segment_name,
)
from tillwise.operators import features
from tillwise.queries.features import feature_quantiles
from tillwise.queries.sql_parts import POINTS_CTE
from tillwise.session import create_local_frame
from tillwise.sources.tables import load


def test_coerce_numeric_parses_only_plain_finite_numbers(spark):
    raw_df = create_local_frame(
        spark,
        [(text, text) for text in [*VALID_NUMBERS, *INVALID_NUMBERS]],
        "text string, value string",
    )
    assert dict(
        to_tuples(features.coerce_numeric(raw_df, ["value"]))
    ) == VALID_NUMBERS | dict.fromkeys(INVALID_NUMBERS)


def test_null_and_non_finite_doubles_are_treated_as_incomplete(spark):
    values_df = create_local_frame(
        spark, [(1.5,), (None,), (float("nan"),), (float("-inf"),)], "value double"
    )
    assert to_tuples(features.prepare_points(values_df, ["value"])) == [(1.5,)]
    assert features.filter_incomplete_rows(values_df, ["value"]).count() == 3


def test_constant_feature_standardises_to_zero(spark):
    points_df = create_local_frame(
        spark, [(1.0, 0.1), (3.0, 0.1)] * 7, "x double, y double"
    ).repartition(3)
    scaled_df, scaled_cols = features.standardise(points_df, ["x", "y"])
    assert_same_rows(scaled_df.select(*scaled_cols), [(-1.0, 0.0), (1.0, 0.0)] * 7)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    points = sql(data_dir, f"WITH {POINTS_CTE} FROM points").to_pandas()
    quantiles = to_tuples(feature_quantiles(spark, data_dir))
    assert len(quantiles) == points.analysis_date.nunique() * 3 * len(
        features.PERCENTILES
    )
    for analysis_date, feature, percentile, count, value in quantiles:
        values = points[points.analysis_date == analysis_date][feature].to_numpy()
        assert count == len(values) and value in values
        assert (
            100 * np.mean(values < value) - 0.1
            <= percentile
            <= 100 * np.mean(values <= value) + 0.1
        )


@pytest.mark.parametrize(
    ("frequency", "spend", "name"),
    [
        (5, 20000, HIGH_VALUE),
        (4.99, 20000, REGULAR),
        (5, 19999.99, REGULAR),
        (1, 10000, REGULAR),
        (3, 5000, REGULAR),
        (2.99, 9999.99, INACTIVE),
        (50, 4999.99, INACTIVE),
    ],
)
def test_segment_name_thresholds_are_inclusive(spark, frequency, spend, name):
    means_df = create_local_frame(
        spark, [(frequency, spend)], "frequency double, monetary_value double"
    )
    assert to_tuples(means_df.select(segment_name())) == [(name,)]
    assert to_tuples(
        means_df.select(segment_name(Thresholds(loyal_spend=1, loyal_frequency=1)))
    ) == [(HIGH_VALUE,)]
