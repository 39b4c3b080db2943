"""Which popular product a customer reorders next: a multiclass model over whole histories.

The classes are the products with the most reorders, the features how often the
customer has bought each product.  Naive Bayes fits them in one pass over the examples, whose
counts are sums, so it takes any number of customers and products.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.operators.sampling import DEFAULT_SEED, stratified_split
from cartwise.operators.sizing import checked_broadcast
from cartwise.plans.examples import select_from_probabilities, top_reordered
from cartwise.session import cut_lineage
from cartwise.sources.tables import ShopData, open_shop

MOST_PRODUCTS = 1 << 20  # that can be features
PROBABILITIES = "order_id long, user_id long, product_id long, probability double, rank int, is_label boolean"


def next_product_model(shop: ShopData, holdout: float = 0.2, seed=DEFAULT_SEED) -> DataFrame:
    """The probability of every class for each held-out customer's order, next to what was reordered.

    A share of the customers is held out whole.  A class that none of the others
    reordered has probability 0.
    """
    top = top_reordered(shop.train_lines).select("product_id")
    bags = shop.history.groupBy("user_id").agg(F.collect_list(F.col("product_id").cast("string")).alias("bag"))
    examples = cut_lineage(shop.train_history.where(F.col("reordered") == 1).select("order_id", "user_id", "product_id")
                           .join(checked_broadcast(top), "product_id", "left_semi").join(bags.select("user_id"), "user_id", "left_semi"))
    users = cut_lineage(stratified_split(examples.select("user_id").distinct(), [], holdout, ["user_id"], seed))
    known = cut_lineage(bags.join(users, "user_id"))
    fit = known.where(F.col("part") == "fit").join(examples, "user_id")
    classes = [r[0] for r in fit.select("product_id").distinct().orderBy("product_id").collect()]  # a hundred or so
    if not classes:
        return shop.spark.createDataFrame([], PROBABILITIES)
    others = [r[0] for r in top.collect() if r[0] not in set(classes)]

    vectorizer = CountVectorizer(inputCol="bag", outputCol="features", vocabSize=MOST_PRODUCTS).fit(known)
    code = F.array_position(F.array(*map(F.lit, classes)), F.col("product_id")) - 1
    model = NaiveBayes(labelCol="code").fit(vectorizer.transform(fit).withColumn("code", code.cast("double")))
    orders = examples.groupBy("order_id", "user_id").agg(F.collect_set("product_id").alias("labels"))
    scored = model.transform(vectorizer.transform(known.where(F.col("part") == "holdout").join(orders, "user_id")))
    chances = F.concat(vector_to_array("probability"), F.array_repeat(F.lit(0.0), len(others)))
    pairs = F.arrays_zip(F.array(*map(F.lit, classes + others)).alias("product_id"), chances.alias("probability"))
    rank = Window.partitionBy("order_id").orderBy(F.desc("probability"), "product_id")
    return (scored.select("order_id", "user_id", "labels", F.inline(pairs).alias("product_id", "probability"))
            .select("order_id", "user_id", F.col("product_id").cast("long").alias("product_id"), "probability",
                    F.row_number().over(rank).cast("int").alias("rank"), F.array_contains("labels", F.col("product_id")).alias("is_label")))


def write_next_products(spark: SparkSession, input_dir: str, output_dir: str, **params) -> DataFrame:
    """Write the probabilities, and the products that they choose for each held-out order; both replace earlier output."""
    out = output_dir.rstrip("/")
    next_product_model(open_shop(spark, input_dir), **params).write.mode("overwrite").parquet(f"{out}/probabilities")
    written = spark.read.parquet(f"{out}/probabilities")
    chosen = select_from_probabilities(written.withColumnRenamed("order_id", "example_id"))
    chosen.withColumnRenamed("example_id", "order_id").write.mode("overwrite").parquet(f"{out}/next_products")
    return written


def next_product_model_from(spark: SparkSession, folder: str) -> DataFrame:
    return next_product_model(open_shop(spark, folder))
