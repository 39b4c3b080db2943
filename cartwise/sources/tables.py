"""Raw scans and the cleaned shop tables that every job reads.

Cleaning rules
--------------
shop_orders
    ``eval_set`` is trimmed and lower-cased; rows that are then identical count
    once.  A distinct row is quarantined when ``eval_set`` is not prior, train
    or test, ``order_number`` is below 1, a column other than
    ``days_since_prior_order`` is null, or its ``order_id`` occurs in another
    distinct row (then every such row is quarantined).
prior_lines / train_lines
    Exact repeats count once.  A distinct row is quarantined when a column is
    null, ``reordered`` is not 0 or 1, ``add_to_cart_order`` is below 1, its
    order is not a kept order of the matching ``eval_set``, or its
    ``(order_id, product_id)`` occurs in another distinct row.  Unknown product
    ids are kept.
products / aisles / departments
    Exact repeats count once; values are never changed.
product_vectors
    Exact repeats count once; a row is quarantined unless it holds exactly 32
    non-null components.

Partitioning: orders and both line tables are hash-partitioned on
``order_id`` once; de-duplication, the conflict windows and the order join all
reuse that partitioning, so each fact table crosses the network one time.
``order_id`` has no hot values (a basket holds at most a few dozen lines),
unlike ``product_id``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.operators.sizing import dealt
from cartwise.session import checkpoint_dir, compact_copy
from cartwise.sources import schemas as S

# Rule names written next to quarantined rows.
RULE_NULL = "null_column"
RULE_EVAL_SET = "bad_eval_set"
RULE_ORDER_NUMBER = "bad_order_number"
RULE_ORDER_CONFLICT = "conflicting_order_id"
RULE_REORDERED = "bad_reordered"
RULE_CART_POSITION = "bad_add_to_cart_order"
RULE_UNKNOWN_ORDER = "unknown_order"
RULE_LINE_CONFLICT = "conflicting_line"
RULE_COMPONENTS = "bad_components"

ORDER_REQUIRED = [c for c in S.ORDER_COLUMNS if c != "days_since_prior_order"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(S.TABLES[name]).parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, folder, name) for name in S.TABLES}


def _any_null(cols) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def _first_rule(checks) -> F.Column:
    """The name of the first failing check, or null when all pass."""
    rule = None
    for cond, name in checks:
        rule = F.when(cond, name) if rule is None else rule.when(cond, name)
    return rule


def _distinct_with_copies(df: DataFrame, cols, cluster_on=None) -> DataFrame:
    """Distinct rows with ``_copies``, the number of raw rows they stand for."""
    if cluster_on:
        df = dealt(df, *cluster_on)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))


def flag_orders(raw_orders: DataFrame) -> DataFrame:
    """Distinct normalized orders with ``_copies`` and ``_rule`` (null = kept)."""
    norm = raw_orders.select(
        *[F.lower(F.trim("eval_set")).alias("eval_set") if c == "eval_set" else F.col(c)
          for c in S.ORDER_COLUMNS])
    distinct = _distinct_with_copies(norm, S.ORDER_COLUMNS, cluster_on=["order_id"])
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id"))
    rule = _first_rule([(_any_null(ORDER_REQUIRED), RULE_NULL),
                        (~F.col("eval_set").isin(*S.EVAL_SETS), RULE_EVAL_SET),
                        (F.col("order_number") < 1, RULE_ORDER_NUMBER),
                        (versions > 1, RULE_ORDER_CONFLICT)])
    return distinct.withColumn("_rule", rule)


def _local_line_checks():
    return [(_any_null(S.LINE_COLUMNS), RULE_NULL),
            (~F.col("reordered").isin(0, 1), RULE_REORDERED),
            (F.col("add_to_cart_order") < 1, RULE_CART_POSITION)]


def local_line_rule() -> F.Column:
    """The rule that a line breaks by its own values, or null."""
    return _first_rule(_local_line_checks())


def _line_versions(raw_lines: DataFrame) -> DataFrame:
    distinct = _distinct_with_copies(raw_lines, S.LINE_COLUMNS, cluster_on=["order_id"])
    versions = F.count(F.lit(1)).over(Window.partitionBy("order_id", "product_id"))
    return distinct.withColumn("_versions", versions)


def flag_lines(raw_lines: DataFrame, orders_of_set: DataFrame) -> DataFrame:
    """Distinct lines with their order's columns, ``_copies`` and ``_rule`` (null = kept)."""
    joined = _line_versions(raw_lines).join(orders_of_set, "order_id", "left")
    rule = _first_rule(_local_line_checks() + [
        (F.col("user_id").isNull(), RULE_UNKNOWN_ORDER),
        (F.col("_versions") > 1, RULE_LINE_CONFLICT)])
    return joined.withColumn("_rule", rule).drop("_versions")


def flag_plain(raw: DataFrame) -> DataFrame:
    """Catalog tables: repeats count once and nothing is quarantined."""
    return _distinct_with_copies(raw, raw.columns).withColumn("_rule", F.lit(None).cast("string"))


def vectors_rule() -> F.Column:
    comps = F.col("components")
    ok = F.coalesce((F.size(comps) == S.VECTOR_SIZE)
                    & ~F.exists(comps, lambda x: x.isNull()), F.lit(False))
    return F.when(~ok, RULE_COMPONENTS)


def flag_vectors(raw: DataFrame) -> DataFrame:
    return _distinct_with_copies(raw, raw.columns).withColumn("_rule", vectors_rule())


@dataclass
class ShopData:
    """Cleaned tables of one set of raw tables; every attribute is a DataFrame.

    With ``keep``, cleaned and derived tables are written to the cluster's shared
    checkpoint folder when a job first needs them, and read from there afterwards.
    """

    spark: SparkSession
    raw: dict
    keep: bool = False
    _kept: dict = field(default_factory=dict)

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """``build()``, computed once for all jobs on these raw tables if they are kept."""
        if not self.keep or not checkpoint_dir(self.spark):
            return build()
        if name not in self._kept:
            self._kept[name] = compact_copy(build(), name)
        return self._kept[name]

    def planned(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """``build()``, planned once for all jobs on these raw tables and never written."""
        if name not in self._kept:
            self._kept[name] = build()
        return self._kept[name]

    @cached_property
    def flagged_orders(self) -> DataFrame:
        return self.stored("shop_orders", lambda: flag_orders(self.raw["shop_orders"]))

    @cached_property
    def orders(self) -> DataFrame:
        """Kept orders of every eval_set."""
        return self.flagged_orders.where(F.col("_rule").isNull()).select(*S.ORDER_COLUMNS)

    def orders_of(self, eval_set: str) -> DataFrame:
        return self.orders.where(F.col("eval_set") == eval_set)

    @cached_property
    def flagged_prior(self) -> DataFrame:
        return self.stored("prior_lines", lambda: flag_lines(self.raw["prior_lines"], self.orders_of("prior")))

    @cached_property
    def flagged_train(self) -> DataFrame:
        return self.stored("train_lines", lambda: flag_lines(self.raw["train_lines"], self.orders_of("train")))

    @property
    def timed_history(self) -> DataFrame:
        """Kept prior lines with all columns of their order."""
        return self.flagged_prior.where(F.col("_rule").isNull() & F.col("user_id").isNotNull()).drop("_copies", "_rule")

    @cached_property
    def history(self) -> DataFrame:
        """Kept prior lines with their order's columns but placed_at (the feature input)."""
        return self.timed_history.drop("placed_at")

    @cached_property
    def train_history(self) -> DataFrame:
        """Kept train lines with their order's columns."""
        return (self.flagged_train.where(F.col("_rule").isNull() & F.col("user_id").isNotNull())
                .drop("_copies", "_rule", "placed_at"))

    @property
    def prior_lines(self) -> DataFrame:
        return self.history.select(*S.LINE_COLUMNS)

    @property
    def train_lines(self) -> DataFrame:
        return self.train_history.select(*S.LINE_COLUMNS)

    @cached_property
    def products(self) -> DataFrame:
        return self.raw["products"].distinct()

    @cached_property
    def aisles(self) -> DataFrame:
        return self.raw["aisles"].distinct()

    @cached_property
    def departments(self) -> DataFrame:
        return self.raw["departments"].distinct()

    @cached_property
    def product_vectors(self) -> DataFrame:
        return self.raw["product_vectors"].distinct().where(vectors_rule().isNull())

    def flagged(self) -> dict[str, DataFrame]:
        """Every raw table as distinct rows with ``_copies`` and ``_rule``."""
        lines = [*S.LINE_COLUMNS, "_copies", "_rule"]
        return {
            "shop_orders": self.flagged_orders,
            "prior_lines": self.flagged_prior.select(*lines),
            "train_lines": self.flagged_train.select(*lines),
            "products": flag_plain(self.raw["products"]),
            "aisles": flag_plain(self.raw["aisles"]),
            "departments": flag_plain(self.raw["departments"]),
            "product_vectors": flag_vectors(self.raw["product_vectors"]),
        }


class CleanShopData(ShopData):
    """Tables already cleaned and written by ``load_validated_dataset``."""

    def __init__(self, spark: SparkSession, clean_dir: str):
        base = clean_dir.rstrip("/")
        raw = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in S.TABLES}
        super().__init__(spark, raw)

    @cached_property
    def orders(self) -> DataFrame:
        return self.raw["shop_orders"].select(*S.ORDER_COLUMNS)

    def _lines(self, name: str, eval_set: str) -> DataFrame:
        return self.raw[name].select(*S.LINE_COLUMNS).join(self.orders_of(eval_set), "order_id")

    @property
    def timed_history(self) -> DataFrame:
        return self._lines("prior_lines", "prior")

    @cached_property
    def train_history(self) -> DataFrame:
        return self._lines("train_lines", "train").drop("placed_at")

    @cached_property
    def products(self) -> DataFrame:
        return self.raw["products"]

    @cached_property
    def aisles(self) -> DataFrame:
        return self.raw["aisles"]

    @cached_property
    def departments(self) -> DataFrame:
        return self.raw["departments"]

    @cached_property
    def product_vectors(self) -> DataFrame:
        return self.raw["product_vectors"]


def open_clean(spark: SparkSession, clean_dir: str) -> ShopData:
    """The cleaned tables written by ``load_validated_dataset`` (``<out>/clean``).

    Production pipelines validate once and run every later job from this
    output, which is partitioned by eval_set for order pruning.
    """
    return CleanShopData(spark, clean_dir)


def delivered_files(spark: SparkSession, folder: str) -> tuple:
    """Name, size and change time of every raw file, which tell whether a fitted model is current."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in S.TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}.parquet")
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            f = files.next()
            found.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
    return tuple(sorted(found))


# Opened shops of this session by their files, so that jobs share what is stored.
_SHOPS: dict = {}


def open_shop(spark: SparkSession, folder: str) -> ShopData:
    """Cleaned tables of ``folder``; new or changed files are seen, and cleaned, at the next call."""
    key = (spark.sparkContext.applicationId, delivered_files(spark, folder))
    if key not in _SHOPS:
        _SHOPS[key] = ShopData(spark, read_raw(spark, folder), keep=True)
    return _SHOPS[key]


# DuckDB SQL for the cleaned tables, shared by the reference SQL of every job.
# It defines clean_orders, clean_prior, clean_train, clean_products,
# clean_aisles, clean_departments, clean_vectors, history and train_history.
CLEAN_TABLES_SQL = """
WITH
orders_distinct AS (
  SELECT DISTINCT order_id, user_id, lower(trim(eval_set)) AS eval_set, order_number,
         order_dow, order_hour_of_day, days_since_prior_order, placed_at
  FROM shop_orders),
orders_flagged AS (
  SELECT *, count(*) OVER (PARTITION BY order_id) AS n_versions FROM orders_distinct),
clean_orders AS (
  SELECT order_id, user_id, eval_set, order_number, order_dow, order_hour_of_day,
         days_since_prior_order, placed_at
  FROM orders_flagged
  WHERE n_versions = 1 AND eval_set IN ('prior', 'train', 'test') AND order_number >= 1
    AND order_id IS NOT NULL AND user_id IS NOT NULL AND order_number IS NOT NULL
    AND order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL AND placed_at IS NOT NULL),
prior_flagged AS (
  SELECT *, count(*) OVER (PARTITION BY order_id, product_id) AS n_versions
  FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM prior_lines)),
clean_prior AS (
  SELECT order_id, product_id, add_to_cart_order, reordered FROM prior_flagged
  WHERE n_versions = 1 AND order_id IS NOT NULL AND product_id IS NOT NULL
    AND add_to_cart_order IS NOT NULL AND reordered IS NOT NULL
    AND reordered IN (0, 1) AND add_to_cart_order >= 1
    AND order_id IN (SELECT order_id FROM clean_orders WHERE eval_set = 'prior')),
train_flagged AS (
  SELECT *, count(*) OVER (PARTITION BY order_id, product_id) AS n_versions
  FROM (SELECT DISTINCT order_id, product_id, add_to_cart_order, reordered FROM train_lines)),
clean_train AS (
  SELECT order_id, product_id, add_to_cart_order, reordered FROM train_flagged
  WHERE n_versions = 1 AND order_id IS NOT NULL AND product_id IS NOT NULL
    AND add_to_cart_order IS NOT NULL AND reordered IS NOT NULL
    AND reordered IN (0, 1) AND add_to_cart_order >= 1
    AND order_id IN (SELECT order_id FROM clean_orders WHERE eval_set = 'train')),
clean_products AS (SELECT DISTINCT product_id, product_name, aisle_id, department_id FROM products),
clean_aisles AS (SELECT DISTINCT aisle_id, aisle FROM aisles),
clean_departments AS (SELECT DISTINCT department_id, department FROM departments),
clean_vectors AS (
  SELECT DISTINCT token, components FROM product_vectors
  WHERE len(components) = 32 AND len(list_filter(components, lambda x: x IS NOT NULL)) = 32),
history AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.eval_set,
         o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order
  FROM clean_prior l JOIN clean_orders o ON l.order_id = o.order_id),
train_history AS (
  SELECT l.order_id, l.product_id, l.add_to_cart_order, l.reordered, o.user_id, o.eval_set,
         o.order_number, o.order_dow, o.order_hour_of_day, o.days_since_prior_order
  FROM clean_train l JOIN clean_orders o ON l.order_id = o.order_id)
"""


def with_clean_tables(body: str) -> str:
    """Prefix a query over the cleaned tables with their definitions.

    ``body`` starts with further comma-led CTEs or directly with SELECT.
    """
    body = body.strip()
    if body.startswith(","):
        return CLEAN_TABLES_SQL.rstrip() + body + "\n"
    return CLEAN_TABLES_SQL.rstrip() + "\n" + body + "\n"
