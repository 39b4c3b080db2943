"""The exploratory shopping report, one small table per question.

Each table is a grouped aggregate with map-side partial aggregation, so a
report over billions of lines shuffles only per-partition partial counts.
Catalog names are attached after aggregation (aggregate first, then join),
through size-checked broadcasts of the catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import safe_ratio
from cartwise.operators.ranking import top_n_with_ties
from cartwise.operators.sizing import checked_broadcast
from cartwise.sources.tables import ShopData, open_shop, with_clean_tables, read_table


def _catalog(shop: ShopData, name: str) -> DataFrame:
    df = getattr(shop, name)
    return checked_broadcast(df, bound=shop.raw[name])


def orders_by_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_hour_of_day").agg(F.count(F.lit(1)).alias("n_orders"))


def orders_by_weekday(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_dow").agg(F.count(F.lit(1)).alias("n_orders"))


def orders_by_gap(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("days_since_prior_order").isNotNull())
            .groupBy("days_since_prior_order").agg(F.count(F.lit(1)).alias("n_orders")))


def orders_by_number(orders: DataFrame) -> DataFrame:
    return (orders.where(F.col("eval_set") == "prior")
            .groupBy("order_number").agg(F.count(F.lit(1)).alias("n_orders")))


def orders_per_user(orders: DataFrame) -> DataFrame:
    per_user = (orders.where(F.col("eval_set") == "prior")
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("prior_orders")))
    return per_user.groupBy("prior_orders").agg(F.count(F.lit(1)).alias("n_users"))


def basket_sizes(prior_lines: DataFrame, train_lines: DataFrame) -> DataFrame:
    """Orders per basket size (largest cart position), for prior and train."""
    def sizes(lines, source):
        per_order = lines.groupBy("order_id").agg(F.max("add_to_cart_order").alias("n_items"))
        return per_order.groupBy("n_items").agg(F.count(F.lit(1)).alias("n_orders")) \
            .select(F.lit(source).alias("source"), "n_items", "n_orders")
    return sizes(prior_lines, "prior").unionByName(sizes(train_lines, "train"))


def _product_counts(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("reordered").alias("reorder_rate"),
        F.count_if(F.col("add_to_cart_order") == 1).alias("n_first"))


def bestsellers(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_lines"))
    top = top_n_with_ties(counts, n, [F.desc("n_lines")])
    return (top.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "n_lines", "rank", "product_name"))


def _share_of_total(grouped: DataFrame, count_col: str = "n_lines") -> DataFrame:
    total = F.sum(count_col).over(Window.partitionBy())
    return grouped.withColumn("proportion", safe_ratio(F.col(count_col), total))


def reorder_share(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("reordered").agg(F.count(F.lit(1)).alias("n_lines"))
    return _share_of_total(grouped)


def most_reordered(lines: DataFrame, products: DataFrame, min_count: int = 40,
                   n: int = 10) -> DataFrame:
    counts = _product_counts(lines).where(F.col("n_lines") > min_count)
    top = top_n_with_ties(counts, n, [F.desc("reorder_rate")])
    return (top.join(products, "product_id", "left")
            .select("product_id", "reorder_rate", "n_lines", "rank", "product_name",
                    "aisle_id", "department_id"))


def first_in_cart(lines: DataFrame, products: DataFrame, min_count: int = 10,
                  n: int = 10) -> DataFrame:
    counts = (_product_counts(lines)
              .withColumn("first_share", safe_ratio("n_first", "n_lines"))
              .where(F.col("n_first") > min_count))
    top = top_n_with_ties(counts, n, [F.desc("first_share")])
    return (top.join(products.select("product_id", "product_name"), "product_id", "left")
            .select("product_id", "first_share", "n_first", "rank", "product_name"))


def reorder_rate_by_gap(train_history: DataFrame) -> DataFrame:
    return train_history.groupBy("days_since_prior_order").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("reordered").alias("mean_reorder"))


def popularity_vs_reorder(lines: DataFrame) -> DataFrame:
    return _product_counts(lines).select("product_id", "n_lines", "reorder_rate")


def popularity_trend(popularity: DataFrame, bin_width: int = 10) -> DataFrame:
    bin_start = (F.floor(F.col("n_lines") / F.lit(bin_width)) * F.lit(bin_width)).cast("long")
    return popularity.groupBy(bin_start.alias("bin_start")).agg(
        F.count(F.lit(1)).alias("n_products"), F.avg("reorder_rate").alias("mean_reorder_rate"))


def _keyword_groups(lines: DataFrame, products: DataFrame, keyword: str) -> DataFrame:
    names = products.select("product_id", "product_name")
    return (lines.join(names, "product_id", "left")
            .withColumn("matches", F.col("product_name").contains(F.lit(keyword))))


def keyword_share(lines: DataFrame, products: DataFrame, keyword: str = "Organic") -> DataFrame:
    grouped = (_keyword_groups(lines, products, keyword)
               .groupBy("matches").agg(F.count(F.lit(1)).alias("n_lines")))
    return _share_of_total(grouped)


def keyword_reorder_rate(lines: DataFrame, products: DataFrame,
                         keyword: str = "Organic") -> DataFrame:
    return (_keyword_groups(lines, products, keyword)
            .groupBy("matches").agg(F.avg("reordered").alias("mean_reordered")))


def assortment(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    counts = products.groupBy("department_id", "aisle_id").agg(
        F.count(F.lit(1)).alias("n_products"))
    return (counts.join(departments, "department_id", "left").join(aisles, "aisle_id", "left")
            .select("department_id", "aisle_id", "department", "aisle", "n_products"))


def aisle_sales(lines: DataFrame, products: DataFrame, offered: DataFrame) -> DataFrame:
    """Lines sold per department and aisle (unknown products: one null group)."""
    ids = products.select("product_id", "department_id", "aisle_id")
    sold = (lines.join(ids, "product_id", "left")
            .groupBy("department_id", "aisle_id").agg(F.count(F.lit(1)).alias("n_lines")))
    return (sold.join(offered, ["department_id", "aisle_id"], "left")
            .select("department_id", "aisle_id", "n_lines", "department", "aisle", "n_products"))


def portfolio_rollup(offered: DataFrame, sales: DataFrame) -> DataFrame:
    """Aisle rows, department subtotals and a grand total of three measures."""
    sold = sales.where(F.col("department_id").isNotNull() & F.col("aisle_id").isNotNull()) \
        .select("department_id", "aisle_id", "n_lines")
    rows = (offered.select("department_id", "aisle_id", "n_products")
            .join(sold, ["department_id", "aisle_id"], "left")
            .withColumn("n_lines", F.coalesce("n_lines", F.lit(0)).cast("long"))
            .withColumn("n_aisles_with_sales", (F.col("n_lines") > 0).cast("long")))
    rolled = rows.rollup("department_id", "aisle_id").agg(
        F.grouping_id().alias("_g"),
        F.sum("n_products").cast("long").alias("n_products"),
        F.sum("n_lines").cast("long").alias("n_lines"),
        F.sum("n_aisles_with_sales").cast("long").alias("n_aisles_with_sales"))
    level = (F.when(F.col("_g") == 0, "aisle").when(F.col("_g") == 1, "department")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "department_id", "aisle_id", "n_products",
                         "n_lines", "n_aisles_with_sales")


def order_reorder_stats(orders: DataFrame, prior_lines: DataFrame, after: int = 2) -> DataFrame:
    """Size and reorder share of every order numbered above ``after``.

    Both inputs are hash-partitioned on order_id by the cleaning step, so the
    per-order aggregate and the outer join need no further shuffle.
    """
    per_order = prior_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.avg("reordered").alias("reorder_share"))
    return (orders.where(F.col("order_number") > after)
            .select("order_id", "user_id", "eval_set", "order_number")
            .join(per_order, "order_id", "left"))


def habitual_customers(order_stats: DataFrame, order_share: float = 1.0,
                       user_share: float = 1.0) -> DataFrame:
    prior = order_stats.where(F.col("eval_set") == "prior")
    per_user = prior.groupBy("user_id").agg(
        F.count_if(F.col("reorder_share") >= order_share).alias("n_equal"),
        F.count(F.lit(1)).alias("_n"))
    return (per_user.withColumn("percent_equal", safe_ratio("n_equal", "_n"))
            .where(F.col("percent_equal") >= user_share).select("user_id", "n_equal",
                                                                "percent_equal"))


def most_habitual_user(shop: ShopData) -> int | None:
    """The user with most all-reorder orders (ties: smallest id), or None."""
    stats = order_reorder_stats(shop.orders, shop.prior_lines)
    first = (habitual_customers(stats).orderBy(F.desc("n_equal"), "user_id")
             .select("user_id").limit(1).collect())
    return first[0][0] if first else None


def customer_drilldown(shop: ShopData, user_id: int | None = None, after: int = 2) -> DataFrame:
    """One user's prior lines from order ``after + 1`` on, and their train lines."""
    if user_id is None:
        user_id = most_habitual_user(shop)
    if user_id is None:
        user_id = -1
    names = _catalog(shop, "products").select("product_id", "product_name")
    hist = (shop.history.where((F.col("user_id") == user_id) & (F.col("order_number") > after))
            .withColumn("part", F.lit("history")))
    nxt = shop.train_history.where(F.col("user_id") == user_id).withColumn("part", F.lit("next"))
    cols = ["part", "order_id", "order_number", "product_id", "add_to_cart_order", "reordered"]
    return (hist.select(*cols).unionByName(nxt.select(*cols))
            .join(names, "product_id", "left").select(*cols, "product_name"))


def department_reorder_rates(shop: ShopData) -> DataFrame:
    """Reorder rate and basket share of each department and of each of its aisles.

    Lines are summed per basket first, on the partitioning by order that they
    already have; only one row per group and partition moves after that.
    Lines of unknown products form a group with null ids.
    """
    def one_each(name: str, key: str, *values: str) -> DataFrame:
        rows = getattr(shop, name).groupBy(key).agg(F.min(F.struct(*values)).alias("_v"))
        return checked_broadcast(rows.select(key, "_v.*"), bound=shop.raw[name])

    def rates(level: str, per_basket: DataFrame, *keys: str) -> DataFrame:
        return per_basket.groupBy(*keys).agg(
            F.lit(level).alias("level"), F.sum("n").alias("n_lines"), F.sum("again").alias("again"),
            F.count(F.lit(1)).alias("n_baskets"))

    sums = [F.sum("n").alias("n"), F.sum("again").alias("again")]
    lines = shop.prior_lines
    total = lines.agg(F.count_distinct("order_id")).scalar()
    per_aisle = (lines.select("order_id", "product_id", F.lit(1).alias("n"), F.col("reordered").alias("again"))
                 .join(one_each("products", "product_id", "department_id", "aisle_id"), "product_id", "left")
                 .groupBy("order_id", "department_id", "aisle_id").agg(*sums))
    per_department = per_aisle.groupBy("order_id", "department_id").agg(*sums)
    both = rates("aisle", per_aisle, "department_id", "aisle_id").unionByName(
        rates("department", per_department, "department_id").withColumn("aisle_id", F.lit(None).cast("int")))
    return (both.join(one_each("departments", "department_id", "department"), "department_id", "left")
            .join(one_each("aisles", "aisle_id", "aisle"), "aisle_id", "left")
            .select("level", "department_id", "aisle_id", "department", "aisle", "n_lines",
                    safe_ratio("again", "n_lines").alias("reorder_rate"), "n_baskets",
                    safe_ratio(F.col("n_baskets"), total).alias("basket_share")))


def search_products(products: DataFrame, pattern: str = "white wine") -> DataFrame:
    """Catalog rows whose name matches ``pattern`` anywhere, ignoring case (Unicode)."""
    return products.where(F.coalesce(F.col("product_name").rlike("(?iu)" + pattern),
                                     F.lit(False)))


def product_catalog(products: DataFrame, aisles: DataFrame, departments: DataFrame) -> DataFrame:
    return (products.join(aisles, "aisle_id").join(departments, "department_id")
            .select("product_id", "product_name", "aisle", "department"))


def product_key_duplicates(raw_products: DataFrame) -> DataFrame:
    return raw_products.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("product_id").alias("n_distinct_ids"),
        (F.count(F.lit(1)) - F.count_distinct("product_id")).alias("n_repeated_ids"),
        F.count_distinct("product_name").alias("n_distinct_names"),
        F.count_if(F.col("product_name").isNull()).alias("n_null_names"))


def shopping_report(shop: ShopData, keyword: str = "Organic") -> dict[str, DataFrame]:
    """Every section of the exploratory report, by section name."""
    products = _catalog(shop, "products")
    offered = assortment(products, _catalog(shop, "aisles"), _catalog(shop, "departments"))
    sales = aisle_sales(shop.train_lines, products, offered)
    stats = order_reorder_stats(shop.orders, shop.prior_lines)
    popularity = popularity_vs_reorder(shop.train_lines)
    return {
        "orders_by_hour": orders_by_hour(shop.orders),
        "orders_by_weekday": orders_by_weekday(shop.orders),
        "orders_by_gap": orders_by_gap(shop.orders),
        "orders_by_number": orders_by_number(shop.orders),
        "orders_per_user": orders_per_user(shop.orders),
        "basket_sizes": basket_sizes(shop.prior_lines, shop.train_lines),
        "bestsellers": bestsellers(shop.train_lines, products),
        "reorder_share": reorder_share(shop.train_lines),
        "most_reordered": most_reordered(shop.train_lines, products),
        "first_in_cart": first_in_cart(shop.train_lines, products),
        "reorder_rate_by_gap": reorder_rate_by_gap(shop.train_history),
        "popularity_trend": popularity_trend(popularity),
        "keyword_share": keyword_share(shop.train_lines, products, keyword),
        "keyword_reorder_rate": keyword_reorder_rate(shop.train_lines, products, keyword),
        "portfolio_rollup": portfolio_rollup(offered, sales),
        "habitual_customers": habitual_customers(stats),
    }


def report_long(sections: dict[str, DataFrame]) -> DataFrame:
    """All sections in one long table: section, row (JSON of the row)."""
    parts = [df.select(F.lit(name).alias("section"),
                       F.to_json(F.struct(*df.columns)).alias("row"))
             for name, df in sections.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_shopping_report(spark: SparkSession, input_dir: str, output_dir: str,
                          keyword: str = "Organic") -> dict[str, str]:
    """Write each report section as its own Parquet table (replacing earlier output)."""
    paths = {}
    for name, df in shopping_report(open_shop(spark, input_dir), keyword).items():
        path = f"{output_dir.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(path)
        paths[name] = path
    return paths


# ---- entry points over a folder of raw tables ------------------------------

def _shop(spark, folder):
    return open_shop(spark, folder)


def orders_by_hour_from(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_hour(_shop(spark, folder).orders)


def orders_by_weekday_from(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_weekday(_shop(spark, folder).orders)


def orders_by_gap_from(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_gap(_shop(spark, folder).orders)


def orders_by_number_from(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_number(_shop(spark, folder).orders)


def orders_per_user_from(spark: SparkSession, folder: str) -> DataFrame:
    return orders_per_user(_shop(spark, folder).orders)


def basket_sizes_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return basket_sizes(shop.prior_lines, shop.train_lines)


def bestsellers_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return bestsellers(shop.train_lines, _catalog(shop, "products"))


def reorder_share_from(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_share(_shop(spark, folder).train_lines)


def most_reordered_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return most_reordered(shop.train_lines, _catalog(shop, "products"))


def first_in_cart_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return first_in_cart(shop.train_lines, _catalog(shop, "products"))


def reorder_rate_by_gap_from(spark: SparkSession, folder: str) -> DataFrame:
    return reorder_rate_by_gap(_shop(spark, folder).train_history)


def popularity_vs_reorder_from(spark: SparkSession, folder: str) -> DataFrame:
    return popularity_vs_reorder(_shop(spark, folder).train_lines)


def popularity_trend_from(spark: SparkSession, folder: str) -> DataFrame:
    return popularity_trend(popularity_vs_reorder(_shop(spark, folder).train_lines))


def keyword_share_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return keyword_share(shop.train_lines, _catalog(shop, "products"))


def keyword_reorder_rate_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return keyword_reorder_rate(shop.train_lines, _catalog(shop, "products"))


def assortment_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return assortment(shop.products, _catalog(shop, "aisles"), _catalog(shop, "departments"))


def aisle_sales_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    products = _catalog(shop, "products")
    offered = assortment(products, _catalog(shop, "aisles"), _catalog(shop, "departments"))
    return aisle_sales(shop.train_lines, products, offered)


def portfolio_rollup_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    products = _catalog(shop, "products")
    offered = assortment(products, _catalog(shop, "aisles"), _catalog(shop, "departments"))
    return portfolio_rollup(offered, aisle_sales(shop.train_lines, products, offered))


def order_reorder_stats_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return order_reorder_stats(shop.orders, shop.prior_lines)


def habitual_customers_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return habitual_customers(order_reorder_stats(shop.orders, shop.prior_lines))


def customer_drilldown_from(spark: SparkSession, folder: str) -> DataFrame:
    return customer_drilldown(_shop(spark, folder))


def department_reorder_rates_from(spark: SparkSession, folder: str) -> DataFrame:
    return department_reorder_rates(_shop(spark, folder))


def search_products_from(spark: SparkSession, folder: str) -> DataFrame:
    return search_products(_shop(spark, folder).products)


def product_catalog_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = _shop(spark, folder)
    return product_catalog(shop.products, _catalog(shop, "aisles"), _catalog(shop, "departments"))


def product_key_duplicates_from(spark: SparkSession, folder: str) -> DataFrame:
    return product_key_duplicates(read_table(spark, folder, "products"))


def shopping_report_from(spark: SparkSession, folder: str) -> DataFrame:
    return report_long(shopping_report(_shop(spark, folder)))


# ---- reference SQL (DuckDB) -------------------------------------------------

ORDERS_BY_HOUR_SQL = with_clean_tables(
    "SELECT order_hour_of_day, count(*) AS n_orders FROM clean_orders GROUP BY 1")
ORDERS_BY_WEEKDAY_SQL = with_clean_tables(
    "SELECT order_dow, count(*) AS n_orders FROM clean_orders GROUP BY 1")
ORDERS_BY_GAP_SQL = with_clean_tables(
    "SELECT days_since_prior_order, count(*) AS n_orders FROM clean_orders "
    "WHERE days_since_prior_order IS NOT NULL GROUP BY 1")
ORDERS_BY_NUMBER_SQL = with_clean_tables(
    "SELECT order_number, count(*) AS n_orders FROM clean_orders WHERE eval_set = 'prior' GROUP BY 1")
ORDERS_PER_USER_SQL = with_clean_tables("""
SELECT prior_orders, count(*) AS n_users FROM (
  SELECT user_id, count(*) AS prior_orders FROM clean_orders WHERE eval_set = 'prior'
  GROUP BY user_id) GROUP BY prior_orders""")
BASKET_SIZES_SQL = with_clean_tables("""
SELECT source, n_items, count(*) AS n_orders FROM (
  SELECT 'prior' AS source, order_id, max(add_to_cart_order) AS n_items FROM clean_prior GROUP BY order_id
  UNION ALL
  SELECT 'train', order_id, max(add_to_cart_order) FROM clean_train GROUP BY order_id)
GROUP BY source, n_items""")
BESTSELLERS_SQL = with_clean_tables("""
SELECT c.product_id, c.n_lines, CAST(c.rnk AS INTEGER) AS rank, p.product_name FROM (
  SELECT product_id, count(*) AS n_lines, rank() OVER (ORDER BY count(*) DESC) AS rnk
  FROM clean_train GROUP BY product_id) c
LEFT JOIN clean_products p ON p.product_id = c.product_id WHERE c.rnk <= 10""")
REORDER_SHARE_SQL = with_clean_tables("""
SELECT reordered, count(*) AS n_lines, count(*) / sum(count(*)) OVER () AS proportion
FROM clean_train GROUP BY reordered""")
MOST_REORDERED_SQL = with_clean_tables("""
SELECT c.product_id, c.reorder_rate, c.n_lines, CAST(c.rnk AS INTEGER) AS rank, p.product_name,
       p.aisle_id, p.department_id FROM (
  SELECT *, rank() OVER (ORDER BY reorder_rate DESC) AS rnk FROM (
    SELECT product_id, count(*) AS n_lines, avg(reordered) AS reorder_rate
    FROM clean_train GROUP BY product_id) WHERE n_lines > 40) c
LEFT JOIN clean_products p ON p.product_id = c.product_id WHERE c.rnk <= 10""")
FIRST_IN_CART_SQL = with_clean_tables("""
SELECT c.product_id, c.first_share, c.n_first, CAST(c.rnk AS INTEGER) AS rank, p.product_name FROM (
  SELECT *, rank() OVER (ORDER BY first_share DESC) AS rnk FROM (
    SELECT product_id, count(*) FILTER (WHERE add_to_cart_order = 1) AS n_first,
           count(*) FILTER (WHERE add_to_cart_order = 1) / count(*) AS first_share
    FROM clean_train GROUP BY product_id) WHERE n_first > 10) c
LEFT JOIN clean_products p ON p.product_id = c.product_id WHERE c.rnk <= 10""")
REORDER_RATE_BY_GAP_SQL = with_clean_tables("""
SELECT days_since_prior_order, count(*) AS n_lines, avg(reordered) AS mean_reorder
FROM train_history GROUP BY days_since_prior_order""")
POPULARITY_VS_REORDER_SQL = with_clean_tables("""
SELECT product_id, count(*) AS n_lines, avg(reordered) AS reorder_rate
FROM clean_train GROUP BY product_id""")
POPULARITY_TREND_SQL = with_clean_tables("""
SELECT CAST(10 * floor(n_lines / 10) AS BIGINT) AS bin_start, count(*) AS n_products,
       avg(reorder_rate) AS mean_reorder_rate FROM (
  SELECT product_id, count(*) AS n_lines, avg(reordered) AS reorder_rate
  FROM clean_train GROUP BY product_id) GROUP BY 1""")
_KEYWORD_SQL = """,
keyword_lines AS (
  SELECT l.*, contains(p.product_name, 'Organic') AS matches
  FROM clean_train l LEFT JOIN clean_products p ON p.product_id = l.product_id)"""
KEYWORD_SHARE_SQL = with_clean_tables(_KEYWORD_SQL + """
SELECT matches, count(*) AS n_lines, count(*) / sum(count(*)) OVER () AS proportion
FROM keyword_lines GROUP BY matches""")
KEYWORD_REORDER_RATE_SQL = with_clean_tables(_KEYWORD_SQL + """
SELECT matches, avg(reordered) AS mean_reordered FROM keyword_lines GROUP BY matches""")
_ASSORTMENT_SQL = """,
offered AS (
  SELECT c.department_id, c.aisle_id, d.department, a.aisle, c.n_products FROM (
    SELECT department_id, aisle_id, count(*) AS n_products FROM clean_products GROUP BY 1, 2) c
  LEFT JOIN clean_departments d ON d.department_id = c.department_id
  LEFT JOIN clean_aisles a ON a.aisle_id = c.aisle_id),
sales AS (
  SELECT s.department_id, s.aisle_id, s.n_lines, o.department, o.aisle, o.n_products FROM (
    SELECT p.department_id, p.aisle_id, count(*) AS n_lines
    FROM clean_train l LEFT JOIN clean_products p ON p.product_id = l.product_id
    GROUP BY 1, 2) s
  LEFT JOIN offered o ON o.department_id = s.department_id AND o.aisle_id = s.aisle_id)"""
ASSORTMENT_SQL = with_clean_tables(_ASSORTMENT_SQL + "\nSELECT * FROM offered")
AISLE_SALES_SQL = with_clean_tables(_ASSORTMENT_SQL + "\nSELECT * FROM sales")
PORTFOLIO_ROLLUP_SQL = with_clean_tables(_ASSORTMENT_SQL + """,
aisle_rows AS (
  SELECT o.department_id, o.aisle_id, o.n_products, coalesce(s.n_lines, 0) AS n_lines,
         CASE WHEN coalesce(s.n_lines, 0) > 0 THEN 1 ELSE 0 END AS n_aisles_with_sales
  FROM offered o LEFT JOIN sales s
    ON s.department_id = o.department_id AND s.aisle_id = o.aisle_id)
SELECT 'aisle' AS level, department_id, aisle_id, CAST(n_products AS BIGINT) AS n_products,
       CAST(n_lines AS BIGINT) AS n_lines, CAST(n_aisles_with_sales AS BIGINT) AS n_aisles_with_sales
FROM aisle_rows
UNION ALL
SELECT 'department', department_id, NULL, CAST(sum(n_products) AS BIGINT),
       CAST(sum(n_lines) AS BIGINT), CAST(sum(n_aisles_with_sales) AS BIGINT)
FROM aisle_rows GROUP BY department_id
UNION ALL
SELECT 'total', NULL, NULL, CAST(sum(n_products) AS BIGINT), CAST(sum(n_lines) AS BIGINT),
       CAST(sum(n_aisles_with_sales) AS BIGINT) FROM aisle_rows""")
_ORDER_STATS_SQL = """,
order_stats AS (
  SELECT o.order_id, o.user_id, o.eval_set, o.order_number, s.n_lines, s.reorder_share
  FROM clean_orders o LEFT JOIN (
    SELECT order_id, count(*) AS n_lines, avg(reordered) AS reorder_share
    FROM clean_prior GROUP BY order_id) s ON s.order_id = o.order_id
  WHERE o.order_number > 2),
habitual AS (
  SELECT user_id, n_equal, percent_equal FROM (
    SELECT user_id, count(*) FILTER (WHERE reorder_share >= 1.0) AS n_equal,
           count(*) FILTER (WHERE reorder_share >= 1.0) / count(*) AS percent_equal
    FROM order_stats WHERE eval_set = 'prior' GROUP BY user_id)
  WHERE percent_equal >= 1.0)"""
ORDER_REORDER_STATS_SQL = with_clean_tables(_ORDER_STATS_SQL + "\nSELECT * FROM order_stats")
HABITUAL_CUSTOMERS_SQL = with_clean_tables(_ORDER_STATS_SQL + "\nSELECT * FROM habitual")
CUSTOMER_DRILLDOWN_SQL = with_clean_tables(_ORDER_STATS_SQL + """,
chosen AS (SELECT user_id FROM habitual ORDER BY n_equal DESC, user_id LIMIT 1),
picked AS (
  SELECT 'history' AS part, order_id, order_number, product_id, add_to_cart_order, reordered
  FROM history WHERE user_id IN (SELECT user_id FROM chosen) AND order_number > 2
  UNION ALL
  SELECT 'next', order_id, order_number, product_id, add_to_cart_order, reordered
  FROM train_history WHERE user_id IN (SELECT user_id FROM chosen))
SELECT k.*, p.product_name FROM picked k LEFT JOIN clean_products p ON p.product_id = k.product_id""")
DEPARTMENT_REORDER_RATES_SQL = with_clean_tables(""",
placed AS (
  SELECT l.order_id, l.reordered, p.department_id, p.aisle_id
  FROM clean_prior l LEFT JOIN clean_products p ON p.product_id = l.product_id),
levels AS (
  SELECT 'aisle' AS level, department_id, aisle_id, count(*) AS n_lines, avg(reordered) AS reorder_rate,
         count(DISTINCT order_id) AS n_baskets FROM placed GROUP BY department_id, aisle_id
  UNION ALL
  SELECT 'department', department_id, NULL, count(*), avg(reordered), count(DISTINCT order_id)
  FROM placed GROUP BY department_id)
SELECT v.level, v.department_id, v.aisle_id, d.department, a.aisle, v.n_lines, v.reorder_rate, v.n_baskets,
       v.n_baskets / (SELECT count(DISTINCT order_id) FROM clean_prior) AS basket_share
FROM levels v LEFT JOIN clean_departments d ON d.department_id = v.department_id
LEFT JOIN clean_aisles a ON a.aisle_id = v.aisle_id""")
SEARCH_PRODUCTS_SQL = with_clean_tables("""
SELECT * FROM clean_products WHERE regexp_matches(product_name, 'white wine', 'i')""")
PRODUCT_CATALOG_SQL = with_clean_tables("""
SELECT p.product_id, p.product_name, a.aisle, d.department FROM clean_products p
JOIN clean_aisles a ON a.aisle_id = p.aisle_id
JOIN clean_departments d ON d.department_id = p.department_id""")
PRODUCT_KEY_DUPLICATES_SQL = """
SELECT count(*) AS n_rows, count(DISTINCT product_id) AS n_distinct_ids,
       count(*) - count(DISTINCT product_id) AS n_repeated_ids,
       count(DISTINCT product_name) AS n_distinct_names,
       count(*) FILTER (WHERE product_name IS NULL) AS n_null_names
FROM products"""
