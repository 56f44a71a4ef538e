"""Euclidean distances between feature columns and cluster centres."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import expr, from_json, lit

from tillwise.functions.identifiers import quoted


def sum_columns(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def squared_norm(components: Iterable[Column]) -> Column:
    """Return the squared Euclidean norm of a vector given its components."""
    return sum_columns(component * component for component in components)


def array_literal(values: list, data_type: str) -> Column:
    """Encode nested lists as a single literal, so Spark reuses its generated code when the centres change."""
    return from_json(lit(json.dumps(values)), data_type)


def squared_distances(
    feature_cols: Sequence[str], centres_col: str, num_centres: int
) -> Column:
    """Return an array of the row's squared distances to each of ``num_centres`` centres.

    ``centres_col`` holds the flattened centre coordinates. Entries past the last centre are null, and all entries
    are null if any feature is null. The sums are unrolled because Spark has no codegen for higher-order functions.
    """

    def build_distance_sql(centre_index: int) -> str:
        indexed_features = enumerate(feature_cols, centre_index * len(feature_cols))
        diffs = (
            f"({quoted(name)} - get({quoted(centres_col)}, {index}))"
            for index, name in indexed_features
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(
        f"array({', '.join(map(build_distance_sql, range(num_centres)))})"
    ).cast("array<double>")
