"""Threshold rules that approximate a clustering, for systems that cannot run a model.

The rules form a small decision tree that uses accuracy as its split criterion. In each pass Spark counts the rows
per rule, feature, quantile bin and cluster, and every rule is split into the two or three ranges of one feature
with the highest gain. Considering two cuts at once finds a middle band, which greedy binary splits can miss.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tillwise.clustering.bands import find_optimal_cuts, with_bins
from tillwise.session import create_local_frame
from tillwise.sources.scratch import cached

RFM_PREFIXES = {
    "recency_days": "recency",
    "frequency": "frequency",
    "monetary_value": "monetary",
}

_BINS = 256

# Maps each feature to its (exclusive lower, inclusive upper) bounds. None means unbounded.
Rule = dict[str, tuple[float | None, float | None]]


class _Split(NamedTuple):
    gain: float
    rule: int
    feature: str
    thresholds: list[float]


def learn_rules(
    assigned_df: DataFrame,
    prefixes: Mapping[str, str] = RFM_PREFIXES,
    max_rules: int = 8,
    min_gain: float = 0.001,
) -> DataFrame:
    """Learn exhaustive, non-overlapping rules, each with its majority cluster and its total and correct row counts.

    ``prefixes`` maps each feature to the prefix of its ``_above`` and ``_upto`` columns. Each additional rule
    must improve overall accuracy by more than ``min_gain``.
    """
    spark = assigned_df.sparkSession
    features = list(prefixes)
    bounds_ddl = ", ".join(
        f"{prefix}_above double, {prefix}_upto double" for prefix in prefixes.values()
    )
    schema = f"rule_no int, {bounds_ddl}, cluster int, points bigint, correct bigint"

    with cached(
        assigned_df.select("cluster", *(col(name).cast("double") for name in features))
    ) as training_df:
        quantiles = training_df.approxQuantile(
            features, np.linspace(0, 1, _BINS).tolist(), 0.25 / _BINS
        )
        if not quantiles[0]:
            return create_local_frame(spark, [], schema)
        edges = {
            name: np.unique(values)
            for name, values in zip(features, quantiles, strict=True)
        }
        binned_df = with_bins(training_df, edges)

        rules: list[Rule] = [dict.fromkeys(features, (None, None))]
        while True:
            counts = _count_rows(binned_df, rules, features)
            penalty = min_gain * counts["count"].sum() / len(features)
            new_rules = _apply_splits(rules, _best_splits(counts, penalty), max_rules)
            if len(new_rules) == len(rules):
                break
            rules = new_rules

    sizes = counts[counts["feature"] == features[0]].pivot_table(
        "count", "rule", "cluster", "sum", fill_value=0
    )
    rule_rows = (
        (
            index + 1,
            *sum(rule.values(), ()),
            int(rule_counts.idxmax()),
            int(rule_counts.sum()),
            int(rule_counts.max()),
        )
        for rule, (index, rule_counts) in zip(rules, sizes.iterrows(), strict=True)
    )
    return create_local_frame(spark, rule_rows, schema)


def _rule_predicate(rule: Rule) -> Column:
    lower_conditions = [
        col(name) > low for name, (low, _) in rule.items() if low is not None
    ]
    upper_conditions = [
        col(name) <= high for name, (_, high) in rule.items() if high is not None
    ]
    return reduce(operator.and_, lower_conditions + upper_conditions, lit(True))


def _count_rows(
    binned_df: DataFrame, rules: Sequence[Rule], features: Sequence[str]
) -> pd.DataFrame:
    """Count rows per rule, feature, bin and cluster, with their minimum (``low``) and maximum (``high``) values."""
    rule_index = coalesce(
        *(when(_rule_predicate(rule), index) for index, rule in enumerate(rules))
    )
    feature_structs = (
        struct(
            lit(name).alias("feature"),
            col(f"{name}_bin").alias("bin"),
            col(name).alias("value"),
        )
        for name in features
    )
    counts_df = (
        binned_df.select(
            rule_index.alias("rule"), "cluster", inline(array(*feature_structs))
        )
        .groupBy("rule", "feature", "bin", "cluster")
        .agg(
            count("*").alias("count"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    return counts_df.toArrow().to_pandas()


def _best_splits(counts: pd.DataFrame, penalty: float) -> list[_Split]:
    """Return the splits that gain more than ``penalty`` correctly classified rows per added rule, best first.

    Thresholds are midpoints between adjacent values, so they split decimals and doubles identically.
    """
    splits = []
    for (rule, feature), group in counts.groupby(["rule", "feature"]):
        bin_counts = group.pivot_table("count", "bin", "cluster", "sum", fill_value=0)
        lows, highs = (
            group.groupby("bin").agg({"low": "min", "high": "max"}).to_numpy().T
        )
        prefix_sums = np.vstack(
            [np.zeros(bin_counts.shape[1]), bin_counts.to_numpy().cumsum(axis=0)]
        )
        correct = reduce(
            np.maximum, (sums[None, :] - sums[:, None] for sums in prefix_sums.T)
        )
        cost = np.where(
            np.triu(np.ones(correct.shape, dtype=bool), 1), -correct, np.inf
        )
        for num_intervals in range(2, min(3, len(bin_counts)) + 1):
            cuts = find_optimal_cuts(cost, num_intervals)
            gain = (
                sum(correct[i, j] for i, j in pairwise(cuts))
                - correct[0, -1]
                - penalty * (num_intervals - 1)
            )
            if gain > 0:
                thresholds = [
                    float(highs[cut - 1] + lows[cut]) / 2 for cut in cuts[1:-1]
                ]
                splits.append(_Split(gain, rule, feature, thresholds))
    return sorted(splits, reverse=True)


def _apply_splits(
    rules: Sequence[Rule], splits: Sequence[_Split], max_rules: int
) -> list[Rule]:
    """Split each rule at most once, without exceeding ``max_rules``."""
    children, capacity = {}, max_rules - len(rules)
    for _, index, feature, thresholds in splits:
        if index not in children and len(thresholds) <= capacity:
            low, high = rules[index][feature]
            children[index] = [
                rules[index] | {feature: bounds}
                for bounds in pairwise([low, *thresholds, high])
            ]
            capacity -= len(thresholds)
    return [
        child
        for index, rule in enumerate(rules)
        for child in children.get(index, [rule])
    ]
