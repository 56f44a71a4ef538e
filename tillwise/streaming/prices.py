"""Stream-static joins between POS line items and the price list."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    when,
)

from tillwise.operators import rfm
from tillwise.sources.scratch import materialise

# Product codes above this share of historical line items are best sellers (hot keys), so there are at most 1,000.
_BEST_SELLER_SHARE = 0.001


class StreamPrices:
    """A price lookup, summed per product code once at job startup rather than in every micro-batch.

    A small lookup is broadcast, and a larger one uses a shuffle join. Stateful streams run without adaptive query
    execution (AQE), so the shuffle join salts the hot keys found in ``past_sales_df`` across all partitions.
    """

    def __init__(self, past_sales_df: DataFrame, product: DataFrame):
        self._charges = rfm.build_price_lookup(
            materialise(rfm.sum_unit_prices(product))
        )
        self._best_sellers = []
        if not self._charges.is_small:
            self._best_sellers = past_sales_df.freqItems(
                ["product_code"], _BEST_SELLER_SHARE
            ).first()[0]

    def valued_lines(self, stream_df: DataFrame) -> DataFrame:
        """Join line items to prices. Streaming equivalent of :func:`tillwise.operators.rfm.valued_lines`."""
        lines_df = rfm.filter_identified_sales(stream_df)
        if self._charges.is_small:
            return self._charges.attach(lines_df).select("*", rfm.line_value())
        salted_prices_df, num_salts = self._salted_charges(stream_df)
        lines_df = lines_df.withColumn("_salt", spark_partition_id() % num_salts)
        return (
            lines_df.join(salted_prices_df, ["product_code", "_salt"])
            .drop("_salt")
            .select("*", rfm.line_value())
        )

    def listed_baskets(
        self, stream_df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        """Return the ``key_columns`` of each basket with a product in the price list. May contain duplicates.

        Shuffle-joining line items would spread a basket across partitions and defeat local deduplication. Instead,
        each basket is joined as one row on its first product code, and the rest are looked up only if that one
        has no match.
        """
        if self._charges.is_small:
            return self.valued_lines(stream_df).select(*key_columns)
        code = col("product_code")
        codes = col("codes")
        is_listed = col("is_listed")
        baskets_df = _collect_basket_codes(
            rfm.filter_identified_sales(stream_df).filter(code.isNotNull()), key_columns
        )
        first_code_df = baskets_df.withColumns(
            {"product_code": codes[0], "others": F.slice(codes, 2, size(codes))}
        )
        # A basket that has already matched passes through the second join as one row with a null code.
        remaining_codes = when(is_listed, array(lit(None))).otherwise(col("others"))
        remaining_df = self._mark_listed(first_code_df, key_columns).select(
            *key_columns, explode(remaining_codes).alias("product_code")
        )
        return (
            self._mark_listed(remaining_df, key_columns)
            .filter(code.isNull() | is_listed)
            .select(*key_columns)
        )

    def _mark_listed(self, df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
        """Add an ``is_listed`` flag. Hot and null product codes are salted by ``key_columns`` to avoid skew."""
        salted_prices_df, num_salts = self._salted_charges(df)
        code = col("product_code")
        listed_code = col("_listing")
        salt = when(code.isNull(), F.hash(*key_columns)).otherwise(
            pmod(F.hash(*key_columns), num_salts)
        )
        listings_df = salted_prices_df.select(code.alias("_listing"), "_salt")
        joined_df = df.join(
            listings_df, [code == listed_code, salt == col("_salt")], "left"
        )
        return joined_df.select(*df.columns, listed_code.isNotNull().alias("is_listed"))

    def _salted_charges(self, stream_df: DataFrame) -> tuple[DataFrame, Column]:
        """Return the price lookup replicated per ``_salt`` value, and an expression for each code's salt count."""
        num_partitions = int(
            stream_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_salts = when(
            col("product_code").isin(self._best_sellers), num_partitions
        ).otherwise(1)
        return (
            self._charges.frame.withColumn(
                "_salt", explode(sequence(lit(0), num_salts - 1))
            ),
            num_salts,
        )


def _collect_basket_codes(lines_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Collect each basket's distinct product codes into ``codes`` within each Arrow batch, without a shuffle.

    Row size is bounded by the Arrow batch size. A basket that spans several batches yields one row per batch.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            baskets = (
                pa.table(batch)
                .group_by(key_columns, use_threads=False)
                .aggregate([("product_code", "distinct")])
            )
            yield from baskets.rename_columns([*key_columns, "codes"]).to_batches()

    schema = lines_df.select(*key_columns, array("product_code").alias("codes")).schema
    return lines_df.select(*key_columns, "product_code").mapInArrow(
        aggregate_batches, schema.toNullable()
    )
