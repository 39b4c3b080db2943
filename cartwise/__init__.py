"""cartwise: market-basket analytics and reorder prediction on Spark.

The package turns the raw exports of an online grocery shop (orders, order
lines, products, aisles, departments and stored product vectors) into cleaned
tables, customer and product features, shopping reports, purchase sequences,
product embeddings, boosted-tree basket predictions, multiclass training
examples and user-based recommendations.  Every job is a DataFrame plan that
Spark partitions and shuffles; only scalars and fitted models reach the
driver.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
