"""Customer, product and customer-product features for reorder prediction.

``history`` (prior lines with their order's columns) is the shared input.  It
is hash-partitioned on ``user_id`` once; the pair, user and candidate
aggregations and joins then reuse that partitioning.  Product-level
aggregates run with map-side partial aggregation, so the very popular
products (one may sit in half of all baskets) never gather in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import safe_ratio, ids_text
from cartwise.operators.sizing import checked_broadcast, dealt
from cartwise.sources.schemas import VECTOR_SIZE
from cartwise.sources.tables import ShopData, open_shop, with_clean_tables

TARGET_SETS = ("train", "test")
HISTORY_COLUMNS = ["order_id", "product_id", "add_to_cart_order", "reordered", "user_id",
                   "eval_set", "order_number", "order_dow", "order_hour_of_day",
                   "days_since_prior_order"]
USER_FEATURES = ["user_orders", "user_period", "user_mean_days_since_prior",
                 "user_total_products", "user_reorder_ratio", "user_distinct_products",
                 "user_average_basket", "time_since_last_order"]
VECTOR_COLUMNS = [f"vec_{i}" for i in range(1, VECTOR_SIZE + 1)]
CANDIDATE_COLUMNS = (["order_id", "user_id", "product_id", "eval_set", "up_orders",
                      "up_first_order", "up_last_order", "up_average_cart_position",
                      "prod_orders", "prod_reorder_probability", "prod_reorder_times",
                      "prod_reorder_ratio"] + USER_FEATURES[:7] + ["time_since_last_order",
                      "up_order_rate", "up_orders_since_last_order",
                      "up_order_rate_since_first_order", "reordered"] + VECTOR_COLUMNS)
# The numeric model inputs: every candidate column but ids, eval_set and label.
MODEL_FEATURES = [c for c in CANDIDATE_COLUMNS
                  if c not in ("order_id", "user_id", "product_id", "eval_set", "reordered")]


def order_history(shop: ShopData) -> DataFrame:
    """Each kept prior line with its order's user, number and timing."""
    return shop.history.select(*HISTORY_COLUMNS)


def by_user(shop: ShopData) -> DataFrame:
    """The order history hash-partitioned on user_id, shared by all per-user aggregates."""
    return dealt(order_history(shop), "user_id", bound=shop.raw["prior_lines"])


def purchase_number(history: DataFrame) -> DataFrame:
    """``product_time``: the line's rank among its user's lines of that product."""
    w = Window.partitionBy("user_id", "product_id").orderBy("order_number", "order_id")
    return history.select("order_id", "product_id", "user_id", "order_number",
                          F.row_number().over(w).cast("long").alias("product_time"))


def _pair_aggregate(history: DataFrame) -> DataFrame:
    return history.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("up_orders"),
        F.min("order_number").alias("up_first_order"),
        F.max("order_number").alias("up_last_order"),
        F.avg("add_to_cart_order").alias("up_average_cart_position"),
        F.sum("reordered").alias("_up_reordered"),
        F.count_if(F.col("order_number") > 1).alias("_up_after_first"))


def customers(shop: ShopData) -> DataFrame:
    """One row per customer with a history, built once for all jobs on the shop's files.

    history -> shuffle on user_id -> pair aggregates -> ``bought``, the list of them, next to the
    customer's features, target orders and reordered lines.  Pairs, user features and
    candidates are read off these rows, so that no pair moves or is written a second time.
    """
    def build() -> DataFrame:
        targets = target_orders(shop.orders).groupBy("user_id").agg(
            F.collect_list(F.struct("order_id", "eval_set", "time_since_last_order")).alias("targets"))
        reordered = shop.train_history.where(F.col("reordered") == 1).groupBy("user_id").agg(
            F.collect_list(F.struct("order_id", "product_id")).alias("_reordered"))
        rows = baskets_from_pairs(_pair_aggregate(by_user(shop)))
        for more in (user_order_features(shop.orders), targets, reordered):
            rows = rows.join(more, "user_id", "left")
        return rows

    return shop.stored("customers", build)


def user_product_pairs(shop: ShopData) -> DataFrame:
    """The aggregates of every customer and product."""
    return customers(shop).select("user_id", F.inline("bought"))


def user_product_features(history: DataFrame) -> DataFrame:
    return _pair_aggregate(history).drop("_up_reordered", "_up_after_first")


def product_features_from_pairs(pairs: DataFrame) -> DataFrame:
    """Product aggregates from per-pair counts (lines per pair = orders per pair)."""
    return product_ratios(pairs.groupBy("product_id").agg(
        F.sum("up_orders").alias("lines"), F.sum("_up_reordered").alias("reorders"),
        F.count(F.lit(1)).alias("buyers"), F.count_if(F.col("up_orders") >= 2).alias("repeat_buyers")))


def product_ratios(counts: DataFrame) -> DataFrame:
    """Product features from each product's lines, reorders, buyers and repeat buyers."""
    return counts.select(
        "product_id", F.col("lines").cast("long").alias("prod_orders"),
        safe_ratio("repeat_buyers", "buyers").alias("prod_reorder_probability"),
        (F.lit(1.0) + safe_ratio("reorders", "buyers")).alias("prod_reorder_times"),
        safe_ratio("reorders", "lines").alias("prod_reorder_ratio"))


def product_features(history: DataFrame) -> DataFrame:
    return product_features_from_pairs(_pair_aggregate(history))


def user_order_features(orders: DataFrame) -> DataFrame:
    """Per user over prior orders: last order number, total and mean gap."""
    prior = orders.where(F.col("eval_set") == "prior")
    return prior.groupBy("user_id").agg(
        F.max("order_number").alias("user_orders"),
        F.coalesce(F.sum("days_since_prior_order"), F.lit(0.0)).alias("user_period"),
        F.avg("days_since_prior_order").alias("user_mean_days_since_prior"))


def user_basket_features(history: DataFrame) -> DataFrame:
    agg = history.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("user_total_products"),
        F.count_if(F.col("reordered") == 1).alias("_reordered"),
        F.count_if(F.col("order_number") > 1).alias("_after_first"),
        F.count_distinct("product_id").alias("user_distinct_products"))
    return agg.select("user_id", "user_total_products",
                      safe_ratio("_reordered", "_after_first").alias("user_reorder_ratio"),
                      "user_distinct_products")


def baskets_from_pairs(pairs: DataFrame) -> DataFrame:
    """``user_basket_features`` from the counts of each user and product, which go along in the list ``bought``."""
    agg = pairs.groupBy("user_id").agg(
        F.sum("up_orders").alias("user_total_products"), F.sum("_up_reordered").alias("_reordered"),
        F.sum("_up_after_first").alias("_after_first"), F.count(F.lit(1)).alias("user_distinct_products"),
        F.collect_list(F.struct(*[c for c in pairs.columns if c != "user_id"])).alias("bought"))
    return agg.select("user_id", "user_total_products",
                      safe_ratio("_reordered", "_after_first").alias("user_reorder_ratio"),
                      "user_distinct_products", "bought")


def target_orders(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("eval_set").isin(*TARGET_SETS))
            .select("user_id", "order_id", "eval_set",
                    F.col("days_since_prior_order").alias("time_since_last_order")))


def user_features(orders: DataFrame, history: DataFrame) -> DataFrame:
    """Order and basket features per user and target order (inner on all three)."""
    return with_average_basket(user_order_features(orders).join(user_basket_features(history), "user_id")
                               .join(target_orders(orders), "user_id"))


def with_average_basket(joined: DataFrame, *more: str) -> DataFrame:
    return joined.select(
        "user_id", "order_id", "eval_set", "user_orders", "user_period",
        "user_mean_days_since_prior", "user_total_products", "user_reorder_ratio",
        "user_distinct_products",
        safe_ratio("user_total_products", "user_orders").alias("user_average_basket"),
        "time_since_last_order", *more)


def user_feature_table(shop: ShopData, *more: str) -> DataFrame:
    """``user_features`` of the shop's customers, with ``more`` of the columns of ``customers``."""
    return with_average_basket(customers(shop).select("*", F.inline("targets")), *more)


def reorder_count_target(shop: ShopData, users: DataFrame | None = None) -> DataFrame:
    """Reordered lines in each user's train order, next to the 8 user features."""
    if users is None:
        users = user_feature_table(shop)
    train_users = users.where(F.col("eval_set") == "train")
    counts = shop.train_history.groupBy("user_id").agg(
        F.sum("reordered").cast("long").alias("reorder_cnt"))
    return train_users.join(counts, "user_id").select("user_id", "reorder_cnt", *USER_FEATURES)


def product_vector_lookup(vectors: DataFrame, products: DataFrame) -> DataFrame:
    """Vectors keyed by product id; the end-of-order and other text tokens drop out."""
    from cartwise.functions.columns import is_decimal_long
    ids = vectors.where(is_decimal_long("token")).select(
        F.col("token").cast("long").alias("product_id"), "components")
    known = products.select("product_id").distinct().withColumn("in_catalog", F.lit(True))
    return (ids.join(known, "product_id", "left")
            .select("product_id", "components",
                    F.coalesce("in_catalog", F.lit(False)).alias("in_catalog")))


def vector_columns(vectors: DataFrame) -> DataFrame:
    """Cleaned vectors spread into vec_1..vec_32, keyed by the token text."""
    return vectors.select(F.col("token").alias("_token"),
                          *[F.col("components")[i].alias(f"vec_{i + 1}")
                            for i in range(VECTOR_SIZE)])


def pair_candidates(shop: ShopData) -> DataFrame:
    """One row per target order and previously bought product, with the features of the pair and its user, and the label.

    All of it is in the row of the customer, so nothing is joined or shuffled.
    """
    n = F.col("user_orders")
    cand = user_feature_table(shop, "_reordered", "bought").select("*", F.inline("bought"))
    label = F.coalesce(F.array_contains("_reordered", F.struct("order_id", "product_id")), F.lit(False))
    return cand.select(
        "order_id", "user_id", "product_id", "eval_set", "up_orders", "up_first_order",
        "up_last_order", "up_average_cart_position", *USER_FEATURES,
        safe_ratio("up_orders", n).alias("up_order_rate"),
        (n - F.col("up_last_order")).alias("up_orders_since_last_order"),
        safe_ratio("up_orders", n - F.col("up_first_order") + 1)
        .alias("up_order_rate_since_first_order"),
        F.when(F.col("eval_set") == "train", label.cast("int")).alias("reordered"))


def with_product_columns(shop: ShopData, candidates: DataFrame, vectors: DataFrame | None = None) -> DataFrame:
    """``candidates`` with the features and the vector of their product, by size-checked broadcasts."""
    prods = checked_broadcast(shop.stored("product_features", lambda: product_features_from_pairs(user_product_pairs(shop))))
    stored = vectors is None
    vectors = checked_broadcast(vector_columns(shop.product_vectors if stored else vectors),
                                bound=shop.raw["product_vectors"] if stored else vectors)
    return (candidates.join(prods, "product_id")
            .join(vectors, ids_text("product_id") == F.col("_token"), "left")
            .select(*[c for c in candidates.columns if c not in CANDIDATE_COLUMNS], *CANDIDATE_COLUMNS))


def candidate_features(shop: ShopData, vectors: DataFrame | None = None) -> DataFrame:
    """One row per target order and previously bought product, with 51 features.

    ``vectors`` (token, components) take the place of the stored product vectors.
    """
    return with_product_columns(shop, pair_candidate_table(shop), vectors)


def pair_candidate_table(shop: ShopData) -> DataFrame:
    """``pair_candidates``, read off the customers' rows by all jobs on the shop's files."""
    return shop.planned("pair_candidates", lambda: pair_candidates(shop))


def candidate_table(shop: ShopData) -> DataFrame:
    """``candidate_features`` with the stored product vectors.

    What all candidates of a product have in common is most of a row, so it is
    joined when the table is read and never written once per candidate.
    """
    return shop.planned("candidate_features", lambda: candidate_features(shop))


def write_candidate_feature_table(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Build the labelled candidate table and write it partitioned by eval_set.

    The write replaces any earlier (or partial) output, so a rerun after a
    stop leaves exactly one copy.
    """
    cand = candidate_table(open_shop(spark, input_dir))
    (cand.write.mode("overwrite").partitionBy("eval_set")
     .parquet(f"{output_dir.rstrip('/')}/candidate_features"))
    return spark.read.parquet(f"{output_dir.rstrip('/')}/candidate_features").select(*CANDIDATE_COLUMNS)


def _feature_group(name: str) -> str:
    if name in ("order_id", "user_id", "product_id", "eval_set"):
        return "id"
    if name == "reordered":
        return "label"
    if name.startswith("prod_"):
        return "product"
    if name.startswith("user_") or name == "time_since_last_order":
        return "user"
    if name.startswith("up_"):
        return "pair"
    return "embedding"


# Spark type names of the candidate columns that are not double.
_CANDIDATE_TYPES = {"order_id": "bigint", "user_id": "bigint", "product_id": "bigint",
                    "eval_set": "string", "up_orders": "bigint", "up_first_order": "int",
                    "up_last_order": "int", "prod_orders": "bigint", "user_orders": "int",
                    "user_total_products": "bigint", "user_distinct_products": "bigint",
                    "up_orders_since_last_order": "int", "reordered": "int"}


def feature_column_profile(candidates: DataFrame) -> DataFrame:
    """Type, feature group and fill rate of each candidate column, in one pass."""
    group = _feature_group

    types = {f.name: f.dataType.simpleString() for f in candidates.schema.fields}
    counts = candidates.agg(F.count(F.lit(1)).alias("_n"),
                            *[F.count(F.col(c)).alias(c) for c in CANDIDATE_COLUMNS])
    stack = ", ".join(f"'{c}', {i + 1}, '{types[c]}', '{group(c)}', `{c}`"
                      for i, c in enumerate(CANDIDATE_COLUMNS))
    return counts.selectExpr(
        f"stack({len(CANDIDATE_COLUMNS)}, {stack}) AS "
        "(column_name, position, data_type, feature_group, n_non_null)", "_n AS n_rows"
    ).select("column_name", F.col("position").cast("int"), "data_type", "feature_group",
             F.col("n_rows").cast("long"), F.col("n_non_null").cast("long"))


# ---- entry points over a folder of raw tables ------------------------------

def order_history_from(spark: SparkSession, folder: str) -> DataFrame:
    return order_history(open_shop(spark, folder))


def purchase_number_from(spark: SparkSession, folder: str) -> DataFrame:
    return purchase_number(order_history(open_shop(spark, folder)))


def product_features_from(spark: SparkSession, folder: str) -> DataFrame:
    return product_features(order_history(open_shop(spark, folder)))


def user_order_features_from(spark: SparkSession, folder: str) -> DataFrame:
    return user_order_features(open_shop(spark, folder).orders)


def user_basket_features_from(spark: SparkSession, folder: str) -> DataFrame:
    return user_basket_features(order_history(open_shop(spark, folder)))


def user_features_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = open_shop(spark, folder)
    return user_features(shop.orders, by_user(shop))


def user_product_features_from(spark: SparkSession, folder: str) -> DataFrame:
    return user_product_features(by_user(open_shop(spark, folder)))


def reorder_count_target_from(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_count_target(open_shop(spark, folder))


def candidate_feature_table_from(spark: SparkSession, folder: str) -> DataFrame:
    return candidate_table(open_shop(spark, folder))


def feature_column_profile_from(spark: SparkSession, folder: str) -> DataFrame:
    return feature_column_profile(candidate_table(open_shop(spark, folder)))


def product_vector_lookup_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = open_shop(spark, folder)
    return product_vector_lookup(shop.product_vectors, shop.products)


# ---- reference SQL (DuckDB) -------------------------------------------------

ORDER_HISTORY_SQL = with_clean_tables("SELECT * FROM history")

PURCHASE_NUMBER_SQL = with_clean_tables("""
SELECT order_id, product_id, user_id, order_number,
       CAST(row_number() OVER (PARTITION BY user_id, product_id
                               ORDER BY order_number, order_id) AS BIGINT) AS product_time
FROM history""")

PAIRS_SQL = """,
pairs AS (
  SELECT user_id, product_id, count(*) AS up_orders, min(order_number) AS up_first_order,
         max(order_number) AS up_last_order, avg(add_to_cart_order) AS up_average_cart_position,
         sum(reordered) AS up_reordered
  FROM history GROUP BY user_id, product_id),
product_feats AS (
  SELECT product_id, CAST(sum(up_orders) AS BIGINT) AS prod_orders,
         count(*) FILTER (WHERE up_orders >= 2) / count(*) AS prod_reorder_probability,
         1 + sum(up_reordered) / count(*) AS prod_reorder_times,
         sum(up_reordered) / sum(up_orders) AS prod_reorder_ratio
  FROM pairs GROUP BY product_id),
user_order_feats AS (
  SELECT user_id, max(order_number) AS user_orders,
         coalesce(sum(days_since_prior_order), 0.0) AS user_period,
         avg(days_since_prior_order) AS user_mean_days_since_prior
  FROM clean_orders WHERE eval_set = 'prior' GROUP BY user_id),
user_basket_feats AS (
  SELECT user_id, count(*) AS user_total_products,
         count(*) FILTER (WHERE reordered = 1)
           / nullif(count(*) FILTER (WHERE order_number > 1), 0) AS user_reorder_ratio,
         count(DISTINCT product_id) AS user_distinct_products
  FROM history GROUP BY user_id),
user_feats AS (
  SELECT f.user_id, t.order_id, t.eval_set, f.user_orders, f.user_period,
         f.user_mean_days_since_prior, b.user_total_products, b.user_reorder_ratio,
         b.user_distinct_products,
         b.user_total_products / nullif(f.user_orders, 0) AS user_average_basket,
         t.days_since_prior_order AS time_since_last_order
  FROM user_order_feats f JOIN user_basket_feats b ON f.user_id = b.user_id
  JOIN clean_orders t ON t.user_id = f.user_id AND t.eval_set IN ('train', 'test'))"""

PRODUCT_FEATURES_SQL = with_clean_tables(PAIRS_SQL + "\nSELECT * FROM product_feats")

USER_ORDER_FEATURES_SQL = with_clean_tables(PAIRS_SQL + "\nSELECT * FROM user_order_feats")

USER_BASKET_FEATURES_SQL = with_clean_tables(PAIRS_SQL + "\nSELECT * FROM user_basket_feats")

USER_FEATURES_SQL = with_clean_tables(PAIRS_SQL + "\nSELECT * FROM user_feats")

USER_PRODUCT_FEATURES_SQL = with_clean_tables("""
SELECT user_id, product_id, count(*) AS up_orders, min(order_number) AS up_first_order,
       max(order_number) AS up_last_order, avg(add_to_cart_order) AS up_average_cart_position
FROM history GROUP BY user_id, product_id""")

REORDER_COUNT_TARGET_SQL = with_clean_tables(PAIRS_SQL + """,
train_counts AS (
  SELECT user_id, CAST(sum(reordered) AS BIGINT) AS reorder_cnt
  FROM train_history GROUP BY user_id)
SELECT u.user_id, c.reorder_cnt, u.user_orders, u.user_period, u.user_mean_days_since_prior,
       u.user_total_products, u.user_reorder_ratio, u.user_distinct_products,
       u.user_average_basket, u.time_since_last_order
FROM user_feats u JOIN train_counts c ON u.user_id = c.user_id
WHERE u.eval_set = 'train'""")

VECTOR_LOOKUP_SQL = """,
vector_ids AS (
  SELECT TRY_CAST(token AS BIGINT) AS product_id, components FROM clean_vectors
  WHERE regexp_full_match(token, '[0-9]+') AND TRY_CAST(token AS BIGINT) IS NOT NULL)"""

PRODUCT_VECTOR_LOOKUP_SQL = with_clean_tables(VECTOR_LOOKUP_SQL + """
SELECT v.product_id, v.components,
       v.product_id IN (SELECT product_id FROM clean_products) AS in_catalog
FROM vector_ids v""")

CANDIDATES_SQL = PAIRS_SQL + """,
candidates AS (
  SELECT u.order_id, u.user_id, p.product_id, u.eval_set, p.up_orders, p.up_first_order,
         p.up_last_order, p.up_average_cart_position, f.prod_orders,
         f.prod_reorder_probability, f.prod_reorder_times, f.prod_reorder_ratio,
         u.user_orders, u.user_period, u.user_mean_days_since_prior, u.user_total_products,
         u.user_reorder_ratio, u.user_distinct_products, u.user_average_basket,
         u.time_since_last_order,
         p.up_orders / nullif(u.user_orders, 0) AS up_order_rate,
         u.user_orders - p.up_last_order AS up_orders_since_last_order,
         p.up_orders / nullif(u.user_orders - p.up_first_order + 1, 0)
           AS up_order_rate_since_first_order,
         CASE WHEN u.eval_set = 'train' THEN coalesce(l.reordered, 0) END AS reordered,
         """ + ", ".join(f"v.components[{i}] AS vec_{i}" for i in range(1, VECTOR_SIZE + 1)) + """
  FROM pairs p JOIN user_feats u ON p.user_id = u.user_id
  JOIN product_feats f ON f.product_id = p.product_id
  LEFT JOIN train_history l ON l.order_id = u.order_id AND l.product_id = p.product_id
  LEFT JOIN clean_vectors v ON v.token = CAST(p.product_id AS VARCHAR))"""

CANDIDATE_FEATURE_TABLE_SQL = with_clean_tables(CANDIDATES_SQL + "\nSELECT * FROM candidates")

FEATURE_COLUMN_PROFILE_SQL = with_clean_tables(CANDIDATES_SQL + "\nSELECT * FROM (\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({i + 1} AS INTEGER) AS position, '{t}' AS data_type, "
    f"'{g}' AS feature_group, count(*) AS n_rows, count({c}) AS n_non_null FROM candidates"
    for i, (c, t, g) in enumerate(
        (c, _CANDIDATE_TYPES.get(c, "double"), _feature_group(c)) for c in CANDIDATE_COLUMNS)) + ")")
