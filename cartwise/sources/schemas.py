"""Declared schemas of the seven raw tables; they are never inferred."""

from pyspark.sql import types as T

ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("eval_set", T.StringType()),
    T.StructField("order_number", T.IntegerType()),
    T.StructField("order_dow", T.IntegerType()),
    T.StructField("order_hour_of_day", T.IntegerType()),
    T.StructField("days_since_prior_order", T.DoubleType()),
    T.StructField("placed_at", T.TimestampType()),
])

LINES = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("add_to_cart_order", T.IntegerType()),
    T.StructField("reordered", T.IntegerType()),
])

PRODUCTS = T.StructType([
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("aisle_id", T.IntegerType()),
    T.StructField("department_id", T.IntegerType()),
])

AISLES = T.StructType([
    T.StructField("aisle_id", T.IntegerType()),
    T.StructField("aisle", T.StringType()),
])

DEPARTMENTS = T.StructType([
    T.StructField("department_id", T.IntegerType()),
    T.StructField("department", T.StringType()),
])

PRODUCT_VECTORS = T.StructType([
    T.StructField("token", T.StringType()),
    T.StructField("components", T.ArrayType(T.DoubleType())),
])

# Table name -> declared schema, in the order the tally reports them.
TABLES = {
    "shop_orders": ORDERS,
    "prior_lines": LINES,
    "train_lines": LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "product_vectors": PRODUCT_VECTORS,
}

ORDER_COLUMNS = ORDERS.fieldNames()
LINE_COLUMNS = LINES.fieldNames()
EVAL_SETS = ("prior", "train", "test")
VECTOR_SIZE = 32
