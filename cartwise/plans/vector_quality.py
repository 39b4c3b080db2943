"""Judge product vectors over the whole catalog: are a product's neighbours of its own kind?

Vectors worth using put products next to others of their aisle.  The share of
nearest neighbours from the same aisle is compared with what random neighbours
would give, aisle by aisle.  All products are queries at once: blocks of vectors are
compared by matrix products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.functions.columns import ids_text, norm, safe_ratio
from cartwise.operators.blocks import search_in_blocks
from cartwise.operators.sizing import checked_broadcast
from cartwise.session import cut_lineage
from cartwise.sources.tables import ShopData, open_shop, with_clean_tables

NEIGHBOURS = 5
BLOCK_VECTORS = 16_384
QUERY_VECTORS = 2_048
ROUNDING = 1e-9


def nearest_vectors(vectors: DataFrame, k: int = NEIGHBOURS, block: int = BLOCK_VECTORS,
                    queries: int = QUERY_VECTORS) -> DataFrame:
    """(id, rank, neighbour_id, cosine): each vector's k others of highest cosine, ties by id.

    ``vectors`` are (id, components) with finite norms above 0 and one length.
    """
    def matrix(rows: pa.Table) -> np.ndarray:
        values = rows["components"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return values.reshape(len(rows), -1) if len(rows) else np.zeros((0, 0))

    def nearest(members: pa.Table, wanted: pa.Table) -> pa.Table:
        found = []
        if len(members) and len(wanted):
            ids, a, b = members["id"].to_numpy(), matrix(wanted), matrix(members)
            length_a, length_b = np.sqrt((a * a).sum(axis=1)), np.sqrt((b * b).sum(axis=1))
            cosines = (a / length_a[:, None]) @ (b / length_b[:, None]).T
            for at, id_ in enumerate(wanted["id"].to_numpy()):
                cosines[at, ids == id_] = -np.inf
                least = np.partition(cosines[at], -k)[-k] if len(ids) > k else -2
                near = np.flatnonzero(cosines[at] >= max(least, -2) - ROUNDING)
                # Equal vectors must tie exactly, so the few best are compared by sums in one order.
                exact = np.clip((b[near] * a[at]).sum(axis=1) / (length_b[near] * length_a[at]), -1, 1)
                best = np.lexsort((ids[near], -exact))[:k]
                found.append((np.full(len(best), id_), ids[near][best], exact[best]))
        columns = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table(list(columns), ["id", "neighbour_id", "cosine"])

    best = Window.partitionBy("id").orderBy(F.desc("cosine"), "neighbour_id")
    found = search_in_blocks(vectors, "id", nearest, "id long, neighbour_id long, cosine double", block, queries)
    return (found.withColumn("rank", F.row_number().over(best).cast("int")).where(F.col("rank") <= k)
            .select("id", "rank", "neighbour_id", "cosine"))


def product_neighbours(vectors: DataFrame, products: DataFrame, k: int = NEIGHBOURS) -> tuple[DataFrame, DataFrame]:
    """The catalog's products that have a vector, and (product_id, rank, neighbour_id, cosine) among them."""
    size = norm("components")
    usable = vectors.where((size > 0) & (size < float("inf")))
    known = cut_lineage(products.join(usable, ids_text("product_id") == F.col("token"))
                        .select("product_id", "product_name", "aisle_id", "department_id", "components"))
    near = nearest_vectors(known.select(F.col("product_id").alias("id"), "components"), k)
    return known.drop("components"), cut_lineage(near.withColumnRenamed("id", "product_id"))


def quality_by_aisle(known: DataFrame, near: DataFrame) -> DataFrame:
    """Per aisle: its products with vectors, how many of their neighbours are of their kind, and chance's share."""
    places = known.select("product_id", "aisle_id", "department_id")
    theirs = places.select(F.col("product_id").alias("neighbour_id"), F.col("aisle_id").alias("_aisle"),
                           F.col("department_id").alias("_department"))
    pairs = near.join(checked_broadcast(places), "product_id").join(checked_broadcast(theirs), "neighbour_id")
    shares = pairs.groupBy("aisle_id").agg(
        F.avg((F.col("aisle_id") == F.col("_aisle")).cast("int")).alias("same_aisle_share"),
        F.avg((F.col("department_id") == F.col("_department")).cast("int")).alias("same_department_share"),
        F.avg("cosine").alias("mean_cosine"))
    total = places.agg(F.count("*")).scalar()
    return (places.groupBy("aisle_id").agg(F.count("*").alias("n_products")).join(shares, "aisle_id", "left")
            .select("aisle_id", "n_products", "same_aisle_share", "same_department_share", "mean_cosine",
                    safe_ratio(F.col("n_products") - 1, total - 1).alias("chance_share")))


def write_product_vector_quality(spark: SparkSession, input_dir: str, output_dir: str, k: int = NEIGHBOURS) -> DataFrame:
    """Write every product's neighbours with both names, and the quality by aisle; both replace earlier output."""
    shop, out = open_shop(spark, input_dir), output_dir.rstrip("/")
    known, near = product_neighbours(shop.product_vectors, shop.products, k)
    names = known.select("product_id", "product_name")
    theirs = names.select(F.col("product_id").alias("neighbour_id"), F.col("product_name").alias("neighbour_name"))
    (near.join(checked_broadcast(names), "product_id").join(checked_broadcast(theirs), "neighbour_id")
     .select("product_id", "product_name", "rank", "neighbour_id", "neighbour_name", "cosine")
     .write.mode("overwrite").parquet(f"{out}/product_neighbours"))
    quality_by_aisle(known, near).write.mode("overwrite").parquet(f"{out}/vector_quality")
    return spark.read.parquet(f"{out}/vector_quality")


def product_vector_quality(shop: ShopData) -> DataFrame:
    return quality_by_aisle(*product_neighbours(shop.product_vectors, shop.products))


def product_vector_quality_from(spark: SparkSession, folder: str) -> DataFrame:
    return product_vector_quality(open_shop(spark, folder))


PRODUCT_VECTOR_QUALITY_SQL = with_clean_tables(""",
known AS (
  SELECT p.product_id, p.aisle_id, p.department_id, v.components,
         sqrt(list_dot_product(v.components, v.components)) AS size
  FROM clean_products p JOIN clean_vectors v ON v.token = CAST(p.product_id AS VARCHAR)),
usable AS (SELECT * FROM known WHERE size > 0 AND isfinite(size)),
near AS (
  SELECT a.product_id, a.aisle_id, a.department_id, b.aisle_id AS their_aisle, b.department_id AS their_department,
         list_dot_product(a.components, b.components) / (a.size * b.size) AS cosine
  FROM usable a JOIN usable b ON a.product_id <> b.product_id
  QUALIFY row_number() OVER (PARTITION BY a.product_id ORDER BY cosine DESC, b.product_id) <= 5),
shares AS (
  SELECT aisle_id, avg(CAST(aisle_id = their_aisle AS INT)) AS same_aisle_share,
         avg(CAST(department_id = their_department AS INT)) AS same_department_share, avg(cosine) AS mean_cosine
  FROM near GROUP BY aisle_id)
SELECT u.aisle_id, count(*) AS n_products, any_value(same_aisle_share) AS same_aisle_share,
       any_value(same_department_share) AS same_department_share, any_value(mean_cosine) AS mean_cosine,
       (count(*) - 1) / nullif((SELECT count(*) FROM usable) - 1, 0) AS chance_share
FROM usable u LEFT JOIN shares s ON s.aisle_id = u.aisle_id GROUP BY u.aisle_id""")
