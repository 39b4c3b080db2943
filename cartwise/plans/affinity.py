"""Which products share baskets, and which a customer is due to buy again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import safe_ratio
from cartwise.operators.sizing import checked_broadcast
from cartwise.plans.features import TARGET_SETS
from cartwise.sources.tables import ShopData, open_shop, with_clean_tables

MICROS_PER_DAY = 86_400_000_000


def products_bought_together(lines: DataFrame, min_baskets: int = 40) -> DataFrame:
    """Support, confidence and lift of product pairs in more than ``min_baskets`` baskets.

    ``lines`` hold each product of an order once.  A product in too few
    baskets cannot form such a pair, so it leaves before lines are paired up.
    Pairs are made inside one basket only and counted before they move.
    """
    lines = lines.select("order_id", "product_id")
    n_baskets = lines.agg(F.count_distinct("order_id")).scalar()
    counts = (lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
              .where(F.col("n") > min_baskets))
    frequent = lines.join(checked_broadcast(counts), "product_id").select("order_id", "product_id", "n")
    a = frequent.select("order_id", F.col("product_id").alias("a"), F.col("n").alias("n_a"))
    b = frequent.select("order_id", F.col("product_id").alias("b"), F.col("n").alias("n_b"))
    pairs = (a.join(b, "order_id").where(F.col("a") < F.col("b"))
             .groupBy("a", "b", "n_a", "n_b").agg(F.count(F.lit(1)).alias("n_together"))
             .where(F.col("n_together") > min_baskets))

    def direction(of: str, other: str) -> F.Column:
        return F.struct(F.col(of).alias("product_id"), F.col(other).alias("other_product_id"),
                        F.col(f"n_{of}").alias("n"))

    both = pairs.select("n_together", "n_a", "n_b",
                        F.inline(F.array(direction("a", "b"), direction("b", "a"))))
    together = F.col("n_together").cast("double")
    return both.select("product_id", "other_product_id", "n_together",
                       (together / n_baskets).alias("support"),
                       (together / F.col("n")).alias("confidence"),
                       (together * n_baskets / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))


def repurchase_intervals(shop: ShopData) -> DataFrame:
    """Time since each product's last purchase against the customer's usual interval.

    One row per target order and product that its user bought before.  The
    ratio passes 1 when the product is overdue; it is null for a product
    bought once, or always at the same moment.
    """
    at = F.unix_micros("placed_at")
    placed = shop.orders_of("prior").select("order_id", at.alias("_at"))
    bought = (shop.history.select("order_id", "user_id", "product_id").join(placed, "order_id")
              .groupBy("user_id", "product_id")
              .agg(F.count(F.lit(1)).alias("n_orders"), F.min("_at").alias("_first"), F.max("_at").alias("_last")))
    targets = (shop.orders.where(F.col("eval_set").isin(*TARGET_SETS))
               .select("order_id", "user_id", at.alias("_target")))
    days = (bought.join(targets, "user_id")
            .withColumn("days_between", safe_ratio((F.col("_last") - F.col("_first")) / F.lit(MICROS_PER_DAY),
                                                   F.col("n_orders") - 1))
            .withColumn("days_since_last", (F.col("_target") - F.col("_last")) / F.lit(MICROS_PER_DAY)))
    return days.select("order_id", "user_id", "product_id", "n_orders", "days_between", "days_since_last",
                       safe_ratio("days_since_last", "days_between").alias("due_ratio"))


# ---- entry points over a folder of raw tables ------------------------------

def products_bought_together_from(spark: SparkSession, folder: str) -> DataFrame:
    return products_bought_together(open_shop(spark, folder).prior_lines)


def repurchase_intervals_from(spark: SparkSession, folder: str) -> DataFrame:
    return repurchase_intervals(open_shop(spark, folder))


# ---- reference SQL (DuckDB) -------------------------------------------------

PRODUCTS_BOUGHT_TOGETHER_SQL = with_clean_tables(""",
sizes AS (SELECT product_id, count(*) AS n FROM clean_prior GROUP BY 1),
total AS (SELECT count(DISTINCT order_id) AS n FROM clean_prior),
pairs AS (
  SELECT a.product_id, b.product_id AS other_product_id, count(*) AS n_together
  FROM clean_prior a JOIN clean_prior b ON a.order_id = b.order_id AND a.product_id <> b.product_id
  GROUP BY 1, 2 HAVING count(*) > 40)
SELECT p.product_id, p.other_product_id, p.n_together, p.n_together / t.n AS support,
       p.n_together / a.n AS confidence, (p.n_together / a.n) / (b.n / t.n) AS lift
FROM pairs p JOIN sizes a ON a.product_id = p.product_id
JOIN sizes b ON b.product_id = p.other_product_id CROSS JOIN total t""")

REPURCHASE_INTERVALS_SQL = with_clean_tables(""",
bought AS (
  SELECT h.user_id, h.product_id, count(*) AS n_orders, min(epoch_us(o.placed_at)) AS first_at,
         max(epoch_us(o.placed_at)) AS last_at
  FROM history h JOIN clean_orders o ON o.order_id = h.order_id GROUP BY 1, 2),
spans AS (
  SELECT t.order_id, b.user_id, b.product_id, b.n_orders,
         (b.last_at - b.first_at) / 86400000000 / nullif(b.n_orders - 1, 0) AS days_between,
         (epoch_us(t.placed_at) - b.last_at) / 86400000000 AS days_since_last
  FROM bought b JOIN clean_orders t ON t.user_id = b.user_id AND t.eval_set <> 'prior')
SELECT *, days_since_last / nullif(days_between, 0) AS due_ratio FROM spans""")
