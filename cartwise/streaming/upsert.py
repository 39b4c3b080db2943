"""The user feature table maintained by merging monthly batches.

Kept is what can be added to: counts, sums and product sets of each user, dealt
into buckets of users.  A month's orders and lines are counted by user and merged
into the buckets of these users; only those buckets are written again, so a
month's cost follows its own size and that of the buckets it touches.  Features are
ratios of the counts, taken when the table is read.

Each month writes into its own folder and is complete once Spark's commit marker
stands there.  A restart resumes at the first month without one, and a month
that is applied again starts from the months before it, so it changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.columns import safe_ratio
from cartwise.plans.features import TARGET_SETS
from cartwise.session import work_dir
from cartwise.sources.tables import open_shop
from cartwise.streaming.sources import exists, folders

BUCKETS = 16  # enough for some million users; larger tables want more
COUNTS = ("user_id long, last_order int, period double, gaps long, lines long, reordered long, after_first long, "
          "products array<long>, targets array<struct<order_id: long, eval_set: string, since: double>>")


def _month() -> F.Column:
    return F.date_format("placed_at", "yyyy-MM").alias("month")


def months(orders: DataFrame) -> list[str]:
    """The calendar months present in the orders (a short list)."""
    return sorted(r[0] for r in orders.select(_month()).distinct().collect())


def counted(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """The counts of one batch by user; lines come with their orders."""
    prior, target = F.col("eval_set") == "prior", F.col("eval_set").isin(*TARGET_SETS)
    days = F.when(prior, F.col("days_since_prior_order"))
    by_order = orders.groupBy("user_id").agg(
        F.max(F.when(prior, F.col("order_number"))).alias("last_order"), F.sum(days).alias("period"), F.count(days).alias("gaps"),
        F.collect_list(F.when(target, F.struct("order_id", "eval_set", F.col("days_since_prior_order").alias("since")))).alias("targets"))
    by_line = lines.groupBy("user_id").agg(
        F.count("*").alias("lines"), F.count_if(F.col("reordered") == 1).alias("reordered"),
        F.count_if(F.col("order_number") > 1).alias("after_first"), F.collect_set("product_id").alias("products"))
    return by_order.join(by_line, "user_id", "left")


def merged(parts: list[DataFrame]) -> DataFrame:
    """Counts of several batches as one row per user."""
    names = [c.split()[0] for c in COUNTS.split(", ")[:7]]
    rows = reduce(DataFrame.unionByName, [p.select(*names, "products", "targets") for p in parts])
    return rows.groupBy("user_id").agg(
        F.max("last_order").alias("last_order"), *[F.sum(c).alias(c) for c in names[2:]],
        F.array_distinct(F.flatten(F.collect_list("products"))).alias("products"),
        F.flatten(F.collect_list("targets")).alias("targets"))


def current(spark: SparkSession, table_dir: str, before: str = "9999", buckets: set[int] | None = None) -> DataFrame:
    """The latest counts of every bucket (or of ``buckets``) from the months before ``before``."""
    latest = {}
    for path in folders(spark, f"{table_dir}/counts/month=*/bucket=*"):
        month, bucket = (name.split("=")[1] for name in path.rstrip("/").split("/")[-2:])
        if month < before and (buckets is None or int(bucket) in buckets):
            latest[bucket] = path
    return spark.read.schema(COUNTS).parquet(*latest.values()) if latest else spark.createDataFrame([], COUNTS)


def apply_month(spark: SparkSession, table_dir: str, month: str, orders: DataFrame, lines: DataFrame,
                buckets: int = BUCKETS) -> None:
    """Merge one month's orders and lines into the buckets of their users.  A table keeps its number of buckets."""
    bucket = F.pmod(F.xxhash64("user_id"), F.lit(buckets)).cast("int")
    touched = {r[0] for r in orders.select(bucket).distinct().collect()}
    (merged([counted(orders, lines), current(spark, table_dir, month, touched)]).withColumn("bucket", bucket).repartition("bucket")
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/counts/month={month}"))


def features_of(counts: DataFrame) -> DataFrame:
    """User features per target order, for users with prior orders and lines."""
    rows = counts.where("last_order is not null and lines > 0").withColumn("target", F.explode("targets"))
    return rows.select(
        "user_id", "target.order_id", "target.eval_set", F.col("last_order").alias("user_orders"),
        F.coalesce("period", F.lit(0.0)).alias("user_period"), safe_ratio("period", "gaps").alias("user_mean_days_since_prior"),
        F.col("lines").alias("user_total_products"), safe_ratio("reordered", "after_first").alias("user_reorder_ratio"),
        F.size("products").cast("long").alias("user_distinct_products"),
        safe_ratio("lines", "last_order").alias("user_average_basket"), F.col("target.since").alias("time_since_last_order"))


def user_features_upsert(spark: SparkSession, input_dir: str, table_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Apply every month that is not yet in the table under ``table_dir``, and read the table's features."""
    shop, batches = open_shop(spark, input_dir), f"{table_dir}/batches"
    for name, table in (("orders", shop.orders), ("lines", shop.timed_history)):
        if not exists(spark, f"{batches}/{name}/_SUCCESS"):
            table.withColumn("month", _month()).write.mode("overwrite").partitionBy("month").parquet(f"{batches}/{name}")
    for month in months(shop.orders):
        if not exists(spark, f"{table_dir}/counts/month={month}/_SUCCESS"):
            of_month = [spark.read.schema(f"{ddl(t)}, month string").parquet(f"{batches}/{name}").where(F.col("month") == month)
                        for name, t in (("orders", shop.orders), ("lines", shop.timed_history))]
            apply_month(spark, table_dir, month, *of_month, buckets)
    return features_of(current(spark, table_dir))


def ddl(table: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in table.schema.fields)


def user_features_upsert_from(spark: SparkSession, folder: str) -> DataFrame:
    return user_features_upsert(spark, folder, work_dir(spark, "user-features-upsert"))
