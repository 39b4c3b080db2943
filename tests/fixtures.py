"""Small hand-made shop tables for unit tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from cartwise.sources import schemas as S
from cartwise.sources.tables import ShopData

UTC = dt.timezone.utc


def ts(day: int, hour: int = 10) -> dt.datetime:
    return dt.datetime(2026, 1, 1, hour, tzinfo=UTC) + dt.timedelta(days=day)


# Four customers.  User 1 reorders everything in their third order; user 2
# has a zero-day gap; user 3 has a single prior order (0/0 and an all-null
# gap sum); user 4 reorders nothing.  Order 102 is stored out of cart order.
ORDERS = [
    (101, 1, "prior", 1, 0, 8, None, ts(0)),
    (102, 1, "prior", 2, 0, 9, 7.0, ts(7)),
    (103, 1, "prior", 3, 0, 8, 14.0, ts(21)),
    (104, 1, "train", 4, 0, 10, 7.0, ts(28)),
    (201, 2, "prior", 1, 1, 14, None, ts(1)),
    (202, 2, "prior", 2, 3, 14, 30.0, ts(31)),
    (203, 2, "prior", 3, 3, 18, 0.0, ts(31, 18)),
    (204, 2, "test", 4, 1, 9, 5.0, ts(36)),
    (301, 3, "prior", 1, 4, 23, None, ts(2, 23)),
    (302, 3, "test", 2, 6, 0, 30.0, ts(33, 0)),
    (401, 4, "prior", 1, 2, 12, None, ts(3)),
    (402, 4, "prior", 2, 5, 12, 10.0, ts(13)),
    (403, 4, "train", 3, 1, 13, 3.0, ts(16)),
]
PRIOR = [
    (101, 10, 1, 0), (101, 20, 2, 0), (102, 10, 3, 1), (102, 20, 1, 1), (102, 30, 2, 0),
    (103, 10, 1, 1), (103, 20, 2, 1), (201, 50, 1, 0), (202, 50, 1, 1), (202, 10, 2, 0),
    (203, 40, 1, 0), (203, 50, 2, 1), (301, 10, 1, 0), (401, 20, 1, 0), (402, 30, 1, 0),
]
TRAIN = [(104, 20, 1, 1), (104, 10, 2, 1), (104, 50, 3, 0), (403, 40, 1, 0)]
PRODUCTS = [
    (10, "Pear", 1, 1), (20, "Organic Kefir", 2, 1), (30, "organic plum", 1, 1),
    (40, 'White Wine "Dry", 1L', 3, 2), (50, "Lemonade", 4, 2), (60, "Mint Tea", 5, 2),
]
AISLES = [(1, "fruit"), (2, "dairy"), (3, "wine"), (4, "soft drinks"), (5, "tea")]
DEPARTMENTS = [(1, "fresh"), (2, "drinks")]


def vectors(tokens, dim=S.VECTOR_SIZE):
    out = []
    for i, t in enumerate(tokens):
        out.append((t, [float(((i + 1) * (j + 3)) % 7 - 3) for j in range(dim)]))
    return out


def make_shop(spark, orders=ORDERS, prior=PRIOR, train=TRAIN, products=PRODUCTS,
              aisles=AISLES, departments=DEPARTMENTS, product_vectors=None) -> ShopData:
    if product_vectors is None:
        product_vectors = vectors(["10", "20", "30", "40", "50", "<EOO>"])
    raw = {
        "shop_orders": spark.createDataFrame(orders, S.ORDERS),
        "prior_lines": spark.createDataFrame(prior, S.LINES),
        "train_lines": spark.createDataFrame(train, S.LINES),
        "products": spark.createDataFrame(products, S.PRODUCTS),
        "aisles": spark.createDataFrame(aisles, S.AISLES),
        "departments": spark.createDataFrame(departments, S.DEPARTMENTS),
        "product_vectors": spark.createDataFrame(product_vectors, S.PRODUCT_VECTORS),
    }
    return ShopData(spark, raw)


def rows(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
