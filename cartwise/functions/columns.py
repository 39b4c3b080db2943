"""Scalar column helpers (JVM-side, inside whole-stage code generation)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_ratio(a, b) -> Column:
    """a / b as a double; null when b is zero or null (never raises)."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def binarize(c, threshold: float) -> Column:
    """1 when strictly above the threshold, else 0 (a null value gives 0)."""
    return F.coalesce((col(c) > F.lit(threshold)).cast("int"), F.lit(0))


def ids_text(c) -> Column:
    """A long id written in decimal."""
    return col(c).cast("string")


def seeded_hash(seed, *keys) -> Column:
    """A reproducible pseudo-random 32-hex-digit key for the given row keys.

    md5 of ``'<seed>:<k1>:<k2>...'`` depends only on the seed and the row's
    key, never on partitioning or file order, and sorts uniformly at random.
    """
    parts = [F.lit(str(seed))] + [col(k).cast("string") for k in keys]
    return F.md5(F.concat_ws(":", *parts))


def hash_bucket(hash_col, digits: int) -> Column:
    """The first ``digits`` hex digits of a seeded hash as an integer bucket."""
    return F.conv(F.substring(col(hash_col), 1, digits), 16, 10).cast("long")


def dot(a, b) -> Column:
    """Dot product of two equally long numeric arrays."""
    return F.aggregate(F.zip_with(col(a), col(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, v: acc + v)


def norm(a) -> Column:
    return F.sqrt(F.aggregate(col(a), F.lit(0.0), lambda acc, v: acc + v * v))


def cosine(a, b) -> Column:
    """Cosine similarity, from -1 to 1 whatever the rounding; null when a norm is zero."""
    value = F.try_divide(dot(a, b), norm(a) * norm(b))
    return F.when(value > 1, 1.0).when(value < -1, -1.0).otherwise(value)


def unit(a) -> Column:
    """The array divided by its norm."""
    n = norm(a)
    return F.transform(col(a), lambda x: x / n)


def is_decimal_long(token) -> Column:
    """True when the text is decimal digits that fit a signed 64-bit integer."""
    t = col(token)
    return F.coalesce(t.rlike("^[0-9]+$") & t.try_cast("long").isNotNull(), F.lit(False))
