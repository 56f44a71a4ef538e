"""Market basket analysis: products frequently bought together within each customer segment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    stack,
)

from tillwise.operators import rfm
from tillwise.operators.groups import (
    cumulative_aggregate,
    repartition_by_input_size,
    top_n_per_group,
)
from tillwise.operators.joins import Lookup, skew_safe_join
from tillwise.sources.scratch import materialise, materialise_with_count

LARGE_BASKET = 64

_VISIT_KEYS = ["customer_id", "purchase_time"]
_ITEM_KEYS = ["cluster", "item"]
_PAIR_KEYS = [*_ITEM_KEYS, "other"]
# There are several times more pairs than lines, so scale up the task count for pair counting by this factor.
_PAIRS_PER_LINE = 3


def mine_association_rules(
    pos: DataFrame, product: DataFrame, clusters: DataFrame, min_baskets: int = 5
) -> DataFrame:
    """Return, per cluster, the ordered product pairs in at least ``min_baskets`` baskets, with confidence and lift.

    A basket is the set of listed products that a customer bought, in positive quantity, at one time. ``clusters`` must
    have at most one row per customer; customers without a cluster form their own group.
    """
    sales = (
        pos.dropna(subset=_VISIT_KEYS)
        .filter(col("quantity") > 0)
        .select(*_VISIT_KEYS, "product_code")
    )
    item_index = _index_items_by_frequency(sales, product)
    cluster_lookup = Lookup(
        clusters.select("customer_id", "cluster"), ["customer_id"], even=True
    )
    baskets = materialise(
        rfm.repartition_by_visit(
            cluster_lookup.attach(
                rfm.build_price_lookup(item_index).attach(sales), "left"
            )
        )
        .groupBy(*_VISIT_KEYS, "cluster")
        .agg(sort_array(collect_set("item")).alias("items"))
        .select("cluster", "items")
    )
    directions = stack(lit(2), "item", "other", "other", "item").alias("item", "other")
    ordered_pairs = _find_frequent_pairs(baskets, sales, min_baskets).select(
        "cluster", "baskets", directions
    )

    basket_items = baskets.select("cluster", explode("items").alias("item"))
    paired_items = Lookup(
        ordered_pairs.select(*_ITEM_KEYS).distinct(), _ITEM_KEYS, even=True
    )
    support = paired_items.attach(
        basket_items.groupBy(*_ITEM_KEYS).agg(count("*").alias("holding"))
    )
    product_support = materialise(
        support.join(item_index, "item").select(*_ITEM_KEYS, "product_code", "holding")
    )
    rules = Lookup(product_support, _ITEM_KEYS).attach(ordered_pairs)
    consequents = Lookup(
        product_support.toDF("cluster", "other", "other_code", "other_holding"),
        ["cluster", "other"],
    )
    totals = Lookup(
        baskets.groupBy("cluster").agg(count("*").alias("all_baskets")), ["cluster"]
    )
    confidence = col("baskets") / col("holding")
    return totals.attach(consequents.attach(rules)).select(
        "cluster",
        "product_code",
        "other_code",
        "baskets",
        confidence.alias("confidence"),
        (confidence * col("all_baskets") / col("other_holding")).alias("lift"),
    )


def _index_items_by_frequency(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Assign an ``item`` index to each listed product code with sales, in ascending order of frequency."""
    frequencies = (
        sales.groupBy("product_code").count().join(product, "product_code", "semi")
    )
    indexed = cumulative_aggregate(
        frequencies.withColumn("item", lit(1)), [], ["count", "product_code"], ["item"]
    )
    return materialise(indexed.select("product_code", col("item").cast("int")))


def _find_frequent_pairs(
    baskets: DataFrame, sales: DataFrame, min_baskets: int
) -> DataFrame:
    """Return each frequent pair, keyed by its less frequent item, with its support count in ``baskets``.

    A frequent pair must also occur outside that item's ``min_baskets - 1`` largest baskets. Those baskets are deferred:
    they generate no candidates and are only checked against candidates found elsewhere. This avoids quadratic work on
    oversized baskets, such as those from a till with a stuck clock.
    """
    size = F.size("items")
    item_lists = (
        baskets.filter(size.between(2, LARGE_BASKET))
        .select("*", posexplode("items").alias("index", "item"))
        .filter(col("index") + 1 < size)
        .select(*_ITEM_KEYS, F.slice("items", col("index") + 2, size).alias("others"))
    )
    large_basket_items, large_item_count = materialise_with_count(
        baskets.filter(size > LARGE_BASKET)
        .withColumns({"basket": monotonically_increasing_id(), "size": size})
        .select("cluster", "basket", "size", explode("items").alias("item"))
    )
    if not large_item_count:
        return _count_candidate_pairs(
            item_lists.withColumn("deferred", lit(0)), sales, min_baskets
        )

    other_items = large_basket_items.select("basket", col("item").alias("other"))
    deferred = materialise(
        top_n_per_group(
            large_basket_items, _ITEM_KEYS, [desc("size"), "basket"], min_baskets - 1
        )
    )
    large_pairs = (
        large_basket_items.join(deferred, ["basket", "item"], "anti")
        .join(other_items, "basket")
        .filter("item < other")
    )
    item_lists = item_lists.union(large_pairs.select(*_ITEM_KEYS, array("other")))
    deferred_counts = Lookup(
        deferred.groupBy(*_ITEM_KEYS).agg(count("*").alias("deferred")),
        _ITEM_KEYS,
        even=True,
    )
    candidates = _count_candidate_pairs(
        deferred_counts.attach(item_lists, "left").fillna(0, "deferred"),
        sales,
        min_baskets,
    )
    deferred_candidates = skew_safe_join(
        candidates, deferred.select(*_ITEM_KEYS, "basket"), _ITEM_KEYS
    )
    matches = deferred_candidates.join(other_items, ["basket", "other"], "semi").select(
        *_PAIR_KEYS, lit(1)
    )
    pair_counts = (
        candidates.union(matches)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("baskets").alias("baskets"))
    )
    return materialise(pair_counts.filter(col("baskets") >= min_baskets))


def _count_candidate_pairs(
    item_lists: DataFrame, sales: DataFrame, min_baskets: int
) -> DataFrame:
    """Return partial ``baskets`` counts for pairs that may be frequent once ``deferred`` baskets are included.

    Each row holds an item and the ``others`` from its basket, and rows are partitioned by item. Pairs are therefore
    generated, counted and mostly pruned within one task, without being shuffled or stored.
    """
    return materialise(
        repartition_by_input_size(item_lists, _ITEM_KEYS, _PAIRS_PER_LINE, source=sales)
        .withColumn("other", explode("others"))
        .groupBy(*_PAIR_KEYS, "deferred")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") + col("deferred") >= min_baskets)
        .drop("deferred")
    )
