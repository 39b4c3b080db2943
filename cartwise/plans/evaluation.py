"""Scoring metrics, candidate selection and predicted baskets.

Every function takes any score column, so the same code evaluates a fitted
model's probabilities or a plain feature such as ``up_order_rate``.  Metrics
are single aggregates (one pass, partial aggregation); per-order selection
ranks inside the order (a basket holds a bounded number of candidates).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import safe_ratio
from cartwise.operators.sampling import DEFAULT_SEED, stratified_split
from cartwise.plans.features import CANDIDATES_SQL, pair_candidate_table, reorder_count_target
from cartwise.session import cut_lineage
from cartwise.sources.tables import open_shop, with_clean_tables

DEFAULT_SCORE = "up_order_rate"
DEFAULT_THRESHOLD = 0.21
SWEEP = [round(0.05 * i, 2) for i in range(1, 20)]


def _predicted(score, threshold) -> F.Column:
    return F.coalesce((F.col(score) > F.lit(threshold)), F.lit(False))


def confusion_counts(df: DataFrame, score: str = DEFAULT_SCORE,
                     threshold: float = DEFAULT_THRESHOLD, label: str = "reordered") -> DataFrame:
    pred, y = _predicted(score, threshold), F.col(label) == 1
    return df.agg(F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
                  F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"))


def _rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    accuracy = F.try_divide(tp + tn, n)
    pe = F.try_divide((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    return counts.select(
        "*", accuracy.alias("accuracy"),
        F.try_divide(tp, tp + fn).alias("sensitivity"),
        F.try_divide(tn, tn + fp).alias("specificity"),
        F.try_divide(accuracy - pe, F.lit(1.0) - pe).alias("kappa"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"))


def confusion_matrix(df: DataFrame, score: str = DEFAULT_SCORE,
                     threshold: float = DEFAULT_THRESHOLD, label: str = "reordered") -> DataFrame:
    """2x2 counts with accuracy, sensitivity, specificity and kappa (positive class 1)."""
    return _rates(confusion_counts(df, score, threshold, label)).select(
        "tp", "fp", "fn", "tn", "accuracy", "sensitivity", "specificity", "kappa")


def f1_score(df: DataFrame, score: str = DEFAULT_SCORE, threshold: float = DEFAULT_THRESHOLD,
             label: str = "reordered") -> DataFrame:
    """Precision, recall and F1 pooled over all rows (not averaged per order)."""
    return _rates(confusion_counts(df, score, threshold, label)).select("precision", "recall", "f1")


def loss_metrics(df: DataFrame, score: str = DEFAULT_SCORE, label: str = "reordered") -> DataFrame:
    """Log loss (score clipped to [1e-15, 1 - 1e-15]) and RMSE (unclipped)."""
    rows = df.where(F.col(score).isNotNull())
    p = F.least(F.greatest(F.col(score).cast("double"), F.lit(1e-15)), F.lit(1 - 1e-15))
    y = F.col(label).cast("double")
    term = y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), (-F.avg(term)).alias("log_loss"),
                    F.sqrt(F.avg((F.col(score) - y) * (F.col(score) - y))).alias("rmse"))


def threshold_sweep(df: DataFrame, score: str = DEFAULT_SCORE, thresholds=SWEEP,
                    label: str = "reordered") -> DataFrame:
    """Counts and rates at every threshold, from one scan of the rows."""
    y = F.col(label) == 1
    aggs = []
    for i, t in enumerate(thresholds):
        pred = _predicted(score, t)
        aggs += [F.count_if(pred & y).alias(f"tp{i}"), F.count_if(pred & ~y).alias(f"fp{i}"),
                 F.count_if(~pred & y).alias(f"fn{i}")]
    wide = df.agg(*aggs)
    stack = ", ".join(f"CAST({t} AS DOUBLE), tp{i}, fp{i}, fn{i}" for i, t in enumerate(thresholds))
    long = wide.selectExpr(f"stack({len(thresholds)}, {stack}) AS (threshold, tp, fp, fn)")
    tp, fp, fn = (F.col(c).cast("double") for c in ("tp", "fp", "fn"))
    return long.select("threshold", "tp", "fp", "fn",
                       F.try_divide(tp, tp + fp).alias("precision"),
                       F.try_divide(tp, tp + fn).alias("recall"),
                       F.try_divide(2 * tp, 2 * tp + fp + fn).alias("f1"))


SCORE_BUCKETS = 10_000


def best_threshold(df: DataFrame, score: str = "probability", label: str = "reordered",
                   default: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The threshold with the largest pooled F1 among 0 and all scores, next to F1 at ``default``.

    Scores lie in [0, 1].  Rows are counted per distinct score; running counts
    are taken within buckets of scores and shifted by the buckets above, so
    that no task has to hold all scores.
    """
    s, y = F.col(score).cast("double"), (F.col(label) == 1).cast("long")
    zero = df.sparkSession.range(1).select(F.lit(0.0).alias("threshold"), F.lit(0).cast("long").alias("n"),
                                           F.lit(0).cast("long").alias("hits"))
    counts = (df.where(s.isNotNull()).select(s.alias("threshold"), F.lit(1).cast("long").alias("n"), y.alias("hits"))
              .unionByName(zero).groupBy("threshold").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
              .withColumn("bucket", F.floor(F.col("threshold") * SCORE_BUCKETS)))
    above = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (counts.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("hits").alias("hits"))
               .select("bucket", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("n_above"),
                       F.coalesce(F.sum("hits").over(above), F.lit(0)).alias("hits_above")))
    inside = (Window.partitionBy("bucket").orderBy(F.desc("threshold"))
              .rowsBetween(Window.unboundedPreceding, -1))
    positives = df.agg(F.coalesce(F.sum(y), F.lit(0))).scalar()
    at = (counts.withColumn("n_in", F.coalesce(F.sum("n").over(inside), F.lit(0)))
          .withColumn("hits_in", F.coalesce(F.sum("hits").over(inside), F.lit(0)))
          .join(offsets, "bucket")
          .select("threshold", (F.col("n_in") + F.col("n_above")).cast("double").alias("predicted"),
                  (F.col("hits_in") + F.col("hits_above")).cast("double").alias("tp"),
                  positives.cast("double").alias("positives")))
    rates = at.select("threshold", F.try_divide("tp", "predicted").alias("precision"),
                      F.try_divide("tp", "positives").alias("recall"),
                      F.try_divide(2 * F.col("tp"), F.col("predicted") + F.col("positives")).alias("f1"))
    return (rates.orderBy(F.desc_nulls_last("f1"), "threshold").limit(1)
            .withColumn("f1_at_default", f1_score(df, score, default, label).select("f1").scalar()))


def basket_f1(orders: DataFrame, chosen: DataFrame) -> DataFrame:
    """F1 of each order's predicted basket, with the mean over orders and the F1 pooled over all lines.

    ``orders`` has one row (order_id, n_true) per judged order; ``chosen`` the
    predicted (order_id, product_id, reordered), where ``reordered`` is 1 for a hit.
    An order that reorders nothing and gets no prediction is right: its F1 is 1.
    """
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("product_id")), lambda p: p.cast("string")), " ")
    predicted = chosen.groupBy("order_id").agg(ids.alias("products"), F.count("*").alias("n_predicted"),
                                               F.count_if(F.col("reordered") == 1).alias("n_hit"))
    none = F.lit(0).cast("long")
    judged = cut_lineage(orders.join(predicted, "order_id", "left").select(
        "order_id", F.coalesce("products", F.lit("None")).alias("products"),
        F.coalesce("n_predicted", none).alias("n_predicted"), F.col("n_true").cast("long").alias("n_true"),
        F.coalesce("n_hit", none).alias("n_hit")))
    judged = judged.withColumn("f1", F.coalesce(safe_ratio(2 * F.col("n_hit"), F.col("n_predicted") + F.col("n_true")), F.lit(1.0)))
    over_all = judged.agg(F.avg("f1").alias("mean_f1"),
                          safe_ratio(2 * F.sum("n_hit"), F.sum("n_predicted") + F.sum("n_true")).alias("pooled_f1"))
    return judged.select("*", over_all.select("mean_f1").scalar().alias("mean_f1"),
                         over_all.select("pooled_f1").scalar().alias("pooled_f1"))


def select_by_threshold(cand: DataFrame, score: str = DEFAULT_SCORE,
                        threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Candidates scoring strictly above the threshold (null scores never kept)."""
    return cand.where(F.col(score) > F.lit(threshold)).select(
        "order_id", "user_id", "product_id", "eval_set", F.col(score).alias("score"))


def select_by_count(cand: DataFrame, counts: DataFrame, score: str = DEFAULT_SCORE,
                    count_col: str = "k") -> DataFrame:
    """Each order's k best candidates (falling score, then product id; nulls last).

    An order has one customer, so it is ranked where the customer's count is, and moves once.
    """
    w = Window.partitionBy("user_id", "order_id").orderBy(F.desc_nulls_last("score"), "product_id")
    ranked = (cand.select("order_id", "user_id", "product_id", F.col(score).alias("score")).repartition("user_id")
              .withColumn("rank", F.row_number().over(w).cast("int")))
    ks = counts.select("user_id", F.col(count_col).alias("_k"))
    return (ranked.join(ks, "user_id").where(F.col("rank") <= F.col("_k"))
            .select("order_id", "user_id", "product_id", "rank", "score"))


def baskets(target_orders: DataFrame, selected: DataFrame, score: str = "score") -> DataFrame:
    """One row per target order: selected ids by falling score, or the text None."""
    entries = F.array_sort(F.collect_list(F.struct(
        (-F.col(score)).alias("_s"), F.col("product_id").alias("_p"))))
    per_order = selected.groupBy("order_id").agg(
        F.array_join(F.transform(entries, lambda e: e["_p"].cast("string")), " ").alias("_products"))
    return (target_orders.select("order_id").join(per_order, "order_id", "left")
            .select("order_id", F.coalesce("_products", F.lit("None")).alias("products")))


def write_submission(df: DataFrame, path: str) -> None:
    """Unquoted CSV headed order_id,products, sorted by order_id; replaces old output."""
    (df.select("order_id", "products").orderBy("order_id").write.mode("overwrite")
     .option("header", True).option("quote", "").option("escape", "").csv(path))


# ---- entry points over a folder of raw tables ------------------------------

def _train_candidates(spark, folder):
    return pair_candidate_table(open_shop(spark, folder)).where(F.col("eval_set") == "train")


def confusion_matrix_from(spark: SparkSession, folder: str) -> DataFrame:
    return confusion_matrix(_train_candidates(spark, folder))


def f1_score_from(spark: SparkSession, folder: str) -> DataFrame:
    return f1_score(_train_candidates(spark, folder))


def loss_metrics_from(spark: SparkSession, folder: str) -> DataFrame:
    return loss_metrics(_train_candidates(spark, folder))


def threshold_sweep_from(spark: SparkSession, folder: str) -> DataFrame:
    return threshold_sweep(_train_candidates(spark, folder))


def select_by_threshold_from(spark: SparkSession, folder: str) -> DataFrame:
    return select_by_threshold(pair_candidate_table(open_shop(spark, folder)))


def select_by_count_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = open_shop(spark, folder)
    counts = reorder_count_target(shop).select("user_id", F.col("reorder_cnt").alias("k"))
    return select_by_count(_train_candidates(spark, folder), counts)


def predicted_baskets_from(spark: SparkSession, folder: str) -> DataFrame:
    shop = open_shop(spark, folder)
    selected = select_by_threshold(pair_candidate_table(shop)).where(F.col("eval_set") == "test")
    return baskets(shop.orders_of("test"), selected)


def stratified_split_from(spark: SparkSession, folder: str, p: float = 0.25,
                          seed=DEFAULT_SEED) -> DataFrame:
    rows = _train_candidates(spark, folder).select("order_id", "product_id", "reordered")
    return stratified_split(rows, ["reordered"], p, ["order_id", "product_id"], seed)


# ---- reference SQL (DuckDB) -------------------------------------------------

_TRAIN = CANDIDATES_SQL + """,
train_cands AS (SELECT * FROM candidates WHERE eval_set = 'train'),
counts AS (
  SELECT count(*) FILTER (WHERE coalesce(up_order_rate > 0.21, false) AND reordered = 1) AS tp,
         count(*) FILTER (WHERE coalesce(up_order_rate > 0.21, false) AND reordered <> 1) AS fp,
         count(*) FILTER (WHERE NOT coalesce(up_order_rate > 0.21, false) AND reordered = 1) AS fn,
         count(*) FILTER (WHERE NOT coalesce(up_order_rate > 0.21, false) AND reordered <> 1) AS tn
  FROM train_cands)"""

CONFUSION_MATRIX_SQL = with_clean_tables(_TRAIN + """
SELECT tp, fp, fn, tn, (tp + tn) / nullif(tp + fp + fn + tn, 0) AS accuracy,
       tp / nullif(tp + fn, 0) AS sensitivity, tn / nullif(tn + fp, 0) AS specificity,
       ((tp + tn) / nullif(tp + fp + fn + tn, 0)
         - ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn)) / nullif((tp + fp + fn + tn) ^ 2, 0))
       / nullif(1 - ((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn))
                    / nullif((tp + fp + fn + tn) ^ 2, 0), 0) AS kappa
FROM counts""")

F1_SCORE_SQL = with_clean_tables(_TRAIN + """
SELECT tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1 FROM counts""")

LOSS_METRICS_SQL = with_clean_tables(_TRAIN + """
SELECT count(*) AS n_rows,
       -avg(reordered * ln(least(greatest(up_order_rate, 1e-15), 1 - 1e-15))
            + (1 - reordered) * ln(1 - least(greatest(up_order_rate, 1e-15), 1 - 1e-15))) AS log_loss,
       sqrt(avg((up_order_rate - reordered) ^ 2)) AS rmse
FROM train_cands WHERE up_order_rate IS NOT NULL""")

THRESHOLD_SWEEP_SQL = with_clean_tables(_TRAIN + """,
grid AS (SELECT CAST(round(0.05 * i, 2) AS DOUBLE) AS threshold FROM range(1, 20) t(i)),
swept AS (
  SELECT g.threshold,
         count(*) FILTER (WHERE coalesce(c.up_order_rate > g.threshold, false) AND c.reordered = 1) AS tp,
         count(*) FILTER (WHERE coalesce(c.up_order_rate > g.threshold, false) AND c.reordered <> 1) AS fp,
         count(*) FILTER (WHERE NOT coalesce(c.up_order_rate > g.threshold, false) AND c.reordered = 1) AS fn
  FROM grid g, train_cands c GROUP BY g.threshold)
SELECT threshold, tp, fp, fn, tp / nullif(tp + fp, 0) AS precision, tp / nullif(tp + fn, 0) AS recall,
       2 * tp / nullif(2 * tp + fp + fn, 0) AS f1 FROM swept""")

SELECT_BY_THRESHOLD_SQL = with_clean_tables(CANDIDATES_SQL + """
SELECT order_id, user_id, product_id, eval_set, up_order_rate AS score
FROM candidates WHERE up_order_rate > 0.21""")

SELECT_BY_COUNT_SQL = with_clean_tables(_TRAIN + """,
train_counts AS (
  SELECT u.user_id, CAST(sum(t.reordered) AS BIGINT) AS k
  FROM user_feats u JOIN train_history t ON t.user_id = u.user_id
  WHERE u.eval_set = 'train' GROUP BY u.user_id),
ranked AS (
  SELECT order_id, user_id, product_id, up_order_rate AS score,
         CAST(row_number() OVER (PARTITION BY order_id
              ORDER BY up_order_rate DESC NULLS LAST, product_id) AS INTEGER) AS rank
  FROM train_cands)
SELECT r.order_id, r.user_id, r.product_id, r.rank, r.score
FROM ranked r JOIN train_counts k ON k.user_id = r.user_id WHERE r.rank <= k.k""")

PREDICTED_BASKETS_SQL = with_clean_tables(CANDIDATES_SQL + """,
chosen AS (
  SELECT order_id, string_agg(CAST(product_id AS VARCHAR), ' '
                              ORDER BY up_order_rate DESC, product_id) AS products
  FROM candidates WHERE eval_set = 'test' AND up_order_rate > 0.21 GROUP BY order_id)
SELECT o.order_id, coalesce(c.products, 'None') AS products
FROM clean_orders o LEFT JOIN chosen c ON c.order_id = o.order_id WHERE o.eval_set = 'test'""")

STRATIFIED_SPLIT_SQL = with_clean_tables(_TRAIN + """
SELECT order_id, product_id, reordered,
       CASE WHEN row_number() OVER (PARTITION BY reordered
                 ORDER BY md5('1234' || ':' || CAST(order_id AS VARCHAR) || ':'
                              || CAST(product_id AS VARCHAR)), order_id, product_id)
                 <= ceil(count(*) OVER (PARTITION BY reordered) * 0.25 - 1e-9)
            THEN 'holdout' ELSE 'fit' END AS part
FROM train_cands""")
