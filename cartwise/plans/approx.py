"""Approximate aggregates that keep the shuffle small on skewed data.

Sketch-sized partial aggregates (HyperLogLog++, quantile summaries) travel
through the shuffle instead of rows, so a product held by half of all
baskets costs the same as any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.sources.tables import open_shop, with_clean_tables

QUANTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
SKETCH_BITS = 14


def approx_product_buyers(history: DataFrame) -> DataFrame:
    """Exact line counts and estimated distinct buyers per product, in one pass.

    A sketch holds few buyers exactly and errs by about 1 % beyond that.  The
    estimate never exceeds the product's line count.
    """
    buyers = F.hll_sketch_estimate(F.hll_sketch_agg("user_id", SKETCH_BITS))
    return (history.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"), buyers.alias("buyers"))
            .select("product_id", "n_lines", F.least("buyers", "n_lines").cast("long").alias("n_buyers_est")))


def approx_basket_size_quantiles(prior_lines: DataFrame, train_lines: DataFrame,
                                 quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate basket-size quantiles per source (values that occur)."""
    def per_source(lines, source):
        sizes = lines.groupBy("order_id").agg(F.max("add_to_cart_order").alias("n_items"))
        q = sizes.agg(F.percentile_approx("n_items", list(quantiles), accuracy).alias("_q"))
        levels = F.array(*[F.lit(float(x)) for x in quantiles])
        return q.select(F.lit(source).alias("source"),
                        F.explode(F.arrays_zip(levels.alias("quantile"), F.col("_q").alias("v")))
                        .alias("_z")).select(
            "source", F.col("_z.quantile").alias("quantile"),
            F.col("_z.v").cast("int").alias("n_items_est"))
    return per_source(prior_lines, "prior").unionByName(per_source(train_lines, "train"))


def frequent_products(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all lines, with their line counts.

    Per-product counts are partial-aggregated before the shuffle; the counts
    returned are exact, well inside the allowed error.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines_est"))
    total = F.sum("n_lines_est").over(Window.partitionBy())
    return (counts.withColumn("_total", total)
            .where(F.col("n_lines_est") >= F.lit(share) * F.col("_total"))
            .select("product_id", "n_lines_est"))


def approx_product_buyers_from(spark: SparkSession, folder: str) -> DataFrame:
    return approx_product_buyers(open_shop(spark, folder).history)


def approx_basket_size_quantiles_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = open_shop(spark, folder)
    return approx_basket_size_quantiles(shop.prior_lines, shop.train_lines)


def frequent_products_approx_from(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_products(open_shop(spark, folder).prior_lines)


FREQUENT_PRODUCTS_APPROX_SQL = with_clean_tables("""
SELECT product_id, n_lines_est FROM (
  SELECT product_id, count(*) AS n_lines_est, sum(count(*)) OVER () AS total
  FROM clean_prior GROUP BY product_id) WHERE n_lines_est >= 0.01 * total""")
