"""The validation job: cleaned tables, quarantined rows and a per-table tally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.sources import schemas as S
from cartwise.sources.tables import open_shop, ShopData, with_clean_tables


def tally(shop: ShopData) -> DataFrame:
    """rows_read = rows_kept + rows_repeated + rows_quarantined, per table."""
    parts = []
    for name, flagged in shop.flagged().items():
        parts.append(flagged.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_read"),
            F.count_if(F.col("_rule").isNull()).cast("long").alias("rows_kept"),
            F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("rows_repeated"),
            F.count_if(F.col("_rule").isNotNull()).cast("long").alias("rows_quarantined")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantined(shop: ShopData) -> DataFrame:
    """Every quarantined distinct row: table, rule and the row as JSON."""
    parts = []
    for name, flagged in shop.flagged().items():
        cols = [c for c in flagged.columns if c not in ("_copies", "_rule")]
        parts.append(flagged.where(F.col("_rule").isNotNull()).select(
            F.lit(name).alias("table_name"), F.col("_rule").alias("rule"),
            F.col("_copies").cast("long").alias("copies"),
            F.to_json(F.struct(*cols)).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cleaned_tables(shop: ShopData) -> dict[str, DataFrame]:
    return {
        "shop_orders": shop.orders,
        "prior_lines": shop.prior_lines,
        "train_lines": shop.train_lines,
        "products": shop.products,
        "aisles": shop.aisles,
        "departments": shop.departments,
        "product_vectors": shop.product_vectors,
    }


def load_validated_dataset(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Read the raw tables with declared schemas, write cleaned tables, the
    quarantine and the tally under ``output_dir``, and return the tally.

    Cleaned orders are written partitioned by eval_set so later jobs prune to
    the orders they need.  Every write replaces earlier output (a rerun after
    a stop never appends), and the returned tally is read back from disk.
    """
    shop = open_shop(spark, input_dir)
    out = output_dir.rstrip("/")
    for name, df in cleaned_tables(shop).items():
        writer = df.write.mode("overwrite")
        if name == "shop_orders":
            writer = writer.partitionBy("eval_set")
        writer.parquet(f"{out}/clean/{name}.parquet")
    quarantined(shop).write.mode("overwrite").partitionBy("table_name").parquet(f"{out}/quarantine")
    tally(shop).coalesce(1).write.mode("overwrite").parquet(f"{out}/tally")
    return spark.read.parquet(f"{out}/tally")


def validation_tally_from(spark: SparkSession, folder: str) -> DataFrame:
    return tally(open_shop(spark, folder))


VALIDATION_TALLY_SQL = with_clean_tables("""
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_read,
       (SELECT count(*) FROM clean_orders) AS rows_kept,
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM orders_distinct) AS rows_repeated,
       (SELECT count(*) FROM orders_distinct) - (SELECT count(*) FROM clean_orders) AS rows_quarantined
UNION ALL
SELECT 'prior_lines', (SELECT count(*) FROM prior_lines), (SELECT count(*) FROM clean_prior),
       (SELECT count(*) FROM prior_lines) - (SELECT count(*) FROM prior_flagged),
       (SELECT count(*) FROM prior_flagged) - (SELECT count(*) FROM clean_prior)
UNION ALL
SELECT 'train_lines', (SELECT count(*) FROM train_lines), (SELECT count(*) FROM clean_train),
       (SELECT count(*) FROM train_lines) - (SELECT count(*) FROM train_flagged),
       (SELECT count(*) FROM train_flagged) - (SELECT count(*) FROM clean_train)
UNION ALL
SELECT 'products', (SELECT count(*) FROM products), (SELECT count(*) FROM clean_products),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM clean_products), 0
UNION ALL
SELECT 'aisles', (SELECT count(*) FROM aisles), (SELECT count(*) FROM clean_aisles),
       (SELECT count(*) FROM aisles) - (SELECT count(*) FROM clean_aisles), 0
UNION ALL
SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM clean_departments),
       (SELECT count(*) FROM departments) - (SELECT count(*) FROM clean_departments), 0
UNION ALL
SELECT 'product_vectors', (SELECT count(*) FROM product_vectors), (SELECT count(*) FROM clean_vectors),
       (SELECT count(*) FROM product_vectors)
         - (SELECT count(*) FROM (SELECT DISTINCT token, components FROM product_vectors)),
       (SELECT count(*) FROM (SELECT DISTINCT token, components FROM product_vectors))
         - (SELECT count(*) FROM clean_vectors)""")
