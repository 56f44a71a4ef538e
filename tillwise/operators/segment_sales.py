"""Sales metrics per segment. ``clusters`` maps ``customer_id`` to ``cluster``, with at most one row per customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide

from tillwise.functions.dates import month_start
from tillwise.operators import rfm
from tillwise.operators.groups import top_n_per_group
from tillwise.operators.joins import Lookup, semi_join_batch
from tillwise.sources.scratch import materialise


def _build_cluster_lookup(clusters: DataFrame) -> Lookup:
    return Lookup(clusters.select("customer_id", "cluster"), ["customer_id"], even=True)


def _aggregate_revenue_by(
    column: str, lines: DataFrame, cluster_lookup: Lookup
) -> DataFrame:
    """Sum revenue by cluster and ``column``, pre-aggregating by customer if the join requires a shuffle."""
    revenue = rfm.sum_money(lines, "transaction_value")
    if not cluster_lookup.is_small:
        lines = lines.groupBy("customer_id", column).agg(
            revenue.alias("transaction_value")
        )
    return (
        cluster_lookup.attach(lines)
        .groupBy("cluster", column)
        .agg(revenue.alias("revenue"))
    )


def compute_monthly_revenue(
    pos: DataFrame, product: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute customer count, visit count and revenue per month and cluster.

    Unassigned customers are grouped under a null cluster; line items with a null purchase time are excluded. Sales are
    pre-aggregated by customer before the cluster join, which shrinks its input and reduces skew from house cards.
    """
    lines = rfm.valued_lines(pos.filter(col("purchase_time").isNotNull()), product)
    lines = lines.withColumn("sale_month", month_start(col("purchase_time")))
    monthly_totals = rfm.aggregate_rfm(lines, ["customer_id", "sale_month"])
    return (
        _build_cluster_lookup(clusters)
        .attach(monthly_totals, "left")
        .groupBy("sale_month", "cluster")
        .agg(
            count("*").alias("customers"),
            F.sum("frequency").alias("visits"),
            rfm.sum_money(monthly_totals, "monetary_value").alias("revenue"),
        )
    )


def find_top_products(
    pos: DataFrame, product: DataFrame, clusters: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` product codes by revenue in each cluster, with their distinct buyer counts.

    Quantities are aggregated map-side and priced after aggregation, so line items are shuffled at most once. Counting
    distinct buyers needs another shuffle, so it is done only for the top products.
    """
    cluster_lookup = _build_cluster_lookup(clusters)
    pos = pos.dropna(subset="quantity")
    product = product.dropna(subset="price")
    lines = cluster_lookup.attach(
        rfm.filter_identified_sales(pos).select(
            "customer_id", "product_code", "quantity"
        )
    )
    quantities = lines.groupBy("cluster", "product_code").agg(
        F.sum("quantity").alias("quantity")
    )
    priced_quantities = rfm.build_price_lookup(rfm.sum_unit_prices(product)).attach(
        quantities
    )
    sales = priced_quantities.groupBy("cluster", "product_code").agg(
        rfm.sum_money(priced_quantities, rfm.line_value()).alias("revenue")
    )
    order_by = [desc("revenue"), "product_code"]
    top_products = Lookup(
        top_n_per_group(sales, ["cluster"], order_by, top_n),
        ["cluster", "product_code"],
    )
    customer_products = (
        semi_join_batch(pos, top_products.frame, ["product_code"])
        .select("customer_id", "product_code")
        .distinct()
    )
    return (
        top_products.attach(
            cluster_lookup.attach(rfm.filter_identified_sales(customer_products))
        )
        .groupBy("cluster", "place", "product_code", "revenue")
        .agg(count("*").alias("buyers"))
    )


def compute_category_lift(
    pos: DataFrame, product: DataFrame, clusters: DataFrame
) -> DataFrame:
    """Compute ``revenue``, ``share`` of cluster revenue and ``lift`` per cluster and product category.

    Lift is that share divided by the category's share across all clusters. Above 1, the segment favours the category.
    """
    sales = materialise(
        _aggregate_revenue_by(
            "category",
            rfm.valued_lines(pos, product, by=["category"]),
            _build_cluster_lookup(clusters),
        )
    )
    with_totals = sales
    for total_column, keys in (
        ("in_cluster", ["cluster"]),
        ("in_category", ["category"]),
        ("in_all", []),
    ):
        totals = sales.groupBy(*keys).agg(
            F.sum("revenue").cast("double").alias(total_column)
        )
        with_totals = Lookup(totals, keys).attach(with_totals)
    share = try_divide("revenue", "in_cluster")
    lift = try_divide(share, try_divide("in_category", "in_all"))
    return with_totals.select(*sales.columns, share.alias("share"), lift.alias("lift"))
