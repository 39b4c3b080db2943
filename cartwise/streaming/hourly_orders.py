"""Orders and customers per hour of placing time, from a stream of orders.

Late rows (up to days behind) update the window they belong to: each batch
is landed, the shop_orders rules are applied to everything landed so far
(repeated deliveries once, conflicting versions out), and the counts of
every hour window are rewritten as a new version of the results table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.session import work_dir
from cartwise.sources.schemas import ORDER_COLUMNS
from cartwise.sources.tables import flag_orders, with_clean_tables
from cartwise.streaming.sources import run_until_caught_up, stream_table, write_batch


def hourly_counts(orders: DataFrame) -> DataFrame:
    """Distinct orders and users per one-hour window of placed_at (UTC)."""
    return (orders.groupBy(F.window("placed_at", "1 hour").alias("_w"))
            .agg(F.count_distinct("order_id").alias("n_orders"),
                 F.count_distinct("user_id").alias("n_users"))
            .select(F.col("_w.start").alias("window_start"), "n_orders", "n_users"))


def latest_version(spark: SparkSession, path: str) -> DataFrame:
    versions = spark.read.parquet(path)
    last = versions.agg(F.max("batch_id")).collect()[0][0]
    return versions.where(F.col("batch_id") == last).drop("batch_id")


def hourly_orders_stream(spark: SparkSession, input_dir: str, state_dir: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    landed, results = f"{state_dir}/landed", f"{state_dir}/results"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*ORDER_COLUMNS), landed, batch_id)
        seen = spark.read.parquet(landed).where(F.col("batch_id") <= batch_id).select(*ORDER_COLUMNS)
        kept = flag_orders(seen).where(F.col("_rule").isNull())
        write_batch(hourly_counts(kept), results, batch_id)

    orders = stream_table(spark, input_dir, "shop_orders", max_files_per_trigger)
    run_until_caught_up(orders, handle, f"{state_dir}/checkpoint")
    return latest_version(spark, results)


def hourly_orders_stream_from(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_orders_stream(spark, folder, work_dir(spark, "hourly-orders-stream"))


HOURLY_ORDERS_STREAM_SQL = with_clean_tables("""
SELECT timezone('UTC', time_bucket(INTERVAL 1 HOUR, placed_at)) AS window_start,
       count(DISTINCT order_id) AS n_orders, count(DISTINCT user_id) AS n_users
FROM clean_orders GROUP BY 1""")
