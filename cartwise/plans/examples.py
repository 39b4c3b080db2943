"""Multiclass training examples: a user's sampled purchases as features and
one reordered train product as the label.

Bags are built from an exact seeded sample of prior lines (lines are
sampled, not users); each bag is bounded by the user's history.  The 80/20
split is stratified per label product with the seeded ranking of
``operators.sampling``, and rows are numbered 1..n per part without a
single-partition window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.operators.ranking import top_n_with_ties
from cartwise.operators.sampling import DEFAULT_SEED, exact_sample, numbered, stratified_split
from cartwise.operators.sizing import checked_broadcast
from cartwise.plans.features import CANDIDATES_SQL
from cartwise.plans.sequences import LINE_KEYS, seeded_order_sql, sample_sql
from cartwise.session import cut_lineage
from cartwise.sources.tables import ShopData, open_shop, with_clean_tables

SPLIT_SEED = 12345


def history_bags(history: DataFrame, fraction: float = 0.01, seed=DEFAULT_SEED) -> DataFrame:
    """Per user with sampled lines: their count and product ids joined by spaces."""
    sampled = exact_sample(history, fraction, LINE_KEYS, seed)
    bag = F.array_join(F.transform(F.array_sort(F.collect_list("product_id")),
                                   lambda x: x.cast("string")), " ")
    return sampled.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_items"), bag.alias("bag"))


def reorder_examples(train_history: DataFrame, bags: DataFrame) -> DataFrame:
    """One example per reordered train line whose user has a bag."""
    reordered = train_history.where(F.col("reordered") == 1).select("order_id", "user_id",
                                                                    "product_id")
    return reordered.join(bags.select("user_id", "bag"), "user_id").select(
        "order_id", "user_id", "product_id", "bag")


def top_reordered(train_lines: DataFrame, n: int = 100) -> DataFrame:
    counts = (train_lines.where(F.col("reordered") == 1).groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("n_reordered")))
    return top_n_with_ties(counts, n, [F.desc("n_reordered")]).select(
        "product_id", "n_reordered", "rank")


def format_examples(examples: DataFrame, top: DataFrame, p: float = 0.8,
                    seed=SPLIT_SEED) -> DataFrame:
    """Keep top labels, split each label 80/20, code labels 1..k, number rows."""
    top_ids = checked_broadcast(top.select("product_id"))
    kept = cut_lineage(examples.join(top_ids, "product_id", "left_semi"))
    split = stratified_split(kept, ["product_id"], p, ["order_id", "product_id"], seed,
                             chosen="train", rest="eval")
    codes = (kept.select("product_id").distinct()
             .withColumn("label_code", F.dense_rank().over(Window.orderBy("product_id")).cast("int")))
    rows = cut_lineage(split.join(checked_broadcast(codes), "product_id"))
    rows = numbered(rows, ["order_id", "product_id"], seed, strata=["part"], id_col="example_id")
    line = F.concat(F.col("label_code").cast("string"), F.lit(" "),
                    F.col("example_id").cast("string"), F.lit("| "), F.col("bag"))
    return rows.select("part", "example_id", "label_code", "product_id", "user_id",
                       line.alias("line"))


def training_example_export(shop: ShopData, fraction: float = 0.01, n_top: int = 100,
                            p: float = 0.8, seed=DEFAULT_SEED,
                            split_seed=SPLIT_SEED) -> DataFrame:
    bags = history_bags(shop.history, fraction, seed)
    examples = reorder_examples(shop.train_history, bags)
    return format_examples(examples, top_reordered(shop.train_lines, n_top), p, split_seed)


def write_training_examples(spark: SparkSession, input_dir: str, output_dir: str,
                            fraction: float = 0.01, n_top: int = 100, p: float = 0.8,
                            seed=DEFAULT_SEED, split_seed=SPLIT_SEED) -> DataFrame:
    """Write train and eval parts as text (one example line each, no header),
    replacing earlier output; returns the written rows."""
    out = output_dir.rstrip("/")
    rows = training_example_export(open_shop(spark, input_dir), fraction, n_top, p, seed,
                                   split_seed)
    rows.write.mode("overwrite").parquet(f"{out}/examples")
    written = spark.read.parquet(f"{out}/examples")
    for part in ("train", "eval"):
        (written.where(F.col("part") == part).orderBy("example_id").select("line")
         .write.mode("overwrite").text(f"{out}/{part}_txt"))
    return written


def select_from_probabilities(probs: DataFrame, n: int = 10, threshold: float = 0.21) -> DataFrame:
    """Per example, its best n classes with probability strictly above a threshold."""
    above = probs.where(F.col("probability") > threshold)
    w = Window.partitionBy("example_id").orderBy(F.desc("probability"), "product_id")
    return (above.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n).select("example_id", "rank", "product_id", "probability"))


# ---- entry points over a folder of raw tables ------------------------------

def history_bags_from(spark: SparkSession, folder: str) -> DataFrame:
    return history_bags(open_shop(spark, folder).history)


def reorder_examples_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = open_shop(spark, folder)
    return reorder_examples(shop.train_history, history_bags(shop.history))


def top_reordered_from(spark: SparkSession, folder: str) -> DataFrame:
    return top_reordered(open_shop(spark, folder).train_lines)


def training_example_export_from(spark: SparkSession, folder: str) -> DataFrame:
    return training_example_export(open_shop(spark, folder))


def select_from_probabilities_from(spark: SparkSession, folder: str) -> DataFrame:
    from cartwise.plans.features import candidate_features
    cand = candidate_features(open_shop(spark, folder)).where(F.col("eval_set") == "train")
    probs = cand.select(F.col("order_id").alias("example_id"), "product_id",
                        F.col("up_order_rate").alias("probability"))
    return select_from_probabilities(probs)


# ---- reference SQL (DuckDB) -------------------------------------------------

_BAGS_SQL = f""",
bags AS (
  SELECT user_id, count(*) AS n_items,
         string_agg(CAST(product_id AS VARCHAR), ' ' ORDER BY product_id) AS bag
  FROM {sample_sql('history', 0.01)} GROUP BY user_id),
examples AS (
  SELECT t.order_id, t.user_id, t.product_id, b.bag
  FROM train_history t JOIN bags b ON b.user_id = t.user_id WHERE t.reordered = 1),
top_products AS (
  SELECT product_id, n_reordered, CAST(rnk AS INTEGER) AS rank FROM (
    SELECT product_id, count(*) AS n_reordered, rank() OVER (ORDER BY count(*) DESC) AS rnk
    FROM clean_train WHERE reordered = 1 GROUP BY product_id) WHERE rnk <= 100)"""

HISTORY_BAGS_SQL = with_clean_tables(_BAGS_SQL + "\nSELECT * FROM bags")
REORDER_EXAMPLES_SQL = with_clean_tables(_BAGS_SQL + "\nSELECT * FROM examples")
TOP_REORDERED_SQL = with_clean_tables(_BAGS_SQL + "\nSELECT * FROM top_products")
TRAINING_EXAMPLE_EXPORT_SQL = with_clean_tables(_BAGS_SQL + f""",
kept AS (SELECT * FROM examples WHERE product_id IN (SELECT product_id FROM top_products)),
split AS (
  SELECT *, CASE WHEN row_number() OVER (PARTITION BY product_id
                   ORDER BY {seeded_order_sql(SPLIT_SEED, 'order_id', 'product_id')})
                 <= ceil(count(*) OVER (PARTITION BY product_id) * 0.8 - 1e-9)
            THEN 'train' ELSE 'eval' END AS part
  FROM kept),
coded AS (
  SELECT s.*, c.label_code FROM split s JOIN (
    SELECT product_id, CAST(row_number() OVER (ORDER BY product_id) AS INTEGER) AS label_code
    FROM (SELECT DISTINCT product_id FROM kept)) c ON c.product_id = s.product_id),
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY part
           ORDER BY {seeded_order_sql(SPLIT_SEED, 'order_id', 'product_id')}) AS BIGINT) AS example_id
  FROM coded)
SELECT part, example_id, label_code, product_id, user_id,
       CAST(label_code AS VARCHAR) || ' ' || CAST(example_id AS VARCHAR) || '| ' || bag AS line
FROM numbered""")
SELECT_FROM_PROBABILITIES_SQL = with_clean_tables(CANDIDATES_SQL + """
SELECT example_id, rank, product_id, probability FROM (
  SELECT order_id AS example_id, product_id, up_order_rate AS probability,
         CAST(row_number() OVER (PARTITION BY order_id ORDER BY up_order_rate DESC, product_id)
              AS INTEGER) AS rank
  FROM candidates WHERE eval_set = 'train' AND up_order_rate > 0.21) WHERE rank <= 10""")
