"""Vector arithmetic on array columns with higher-order functions (evaluated in the JVM).

Each distance is null when the two vectors differ in length or either holds a null element.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _valid_pair(a: Column, b: Column) -> Column:
    return (
        (F.size(a) == F.size(b))
        & ~F.exists(a, lambda x: x.isNull())
        & ~F.exists(b, lambda x: x.isNull())
    )


def _sum_pairs(a: Column, b: Column, fn) -> Column:
    return F.aggregate(F.zip_with(a, b, fn), F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def dot(a: Column, b: Column) -> Column:
    return F.when(_valid_pair(a, b), _sum_pairs(a, b, lambda x, y: x.cast("double") * y.cast("double")))


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def manhattan(a: Column, b: Column) -> Column:
    return F.when(_valid_pair(a, b), _sum_pairs(a, b, lambda x, y: F.abs(x.cast("double") - y.cast("double"))))


def euclidean(a: Column, b: Column) -> Column:
    d = _sum_pairs(a, b, lambda x, y: F.pow(x.cast("double") - y.cast("double"), 2))
    return F.when(_valid_pair(a, b), F.sqrt(d))


def minkowski(a: Column, b: Column, p: float) -> Column:
    d = _sum_pairs(a, b, lambda x, y: F.pow(F.abs(x.cast("double") - y.cast("double")), F.lit(float(p))))
    return F.when(_valid_pair(a, b), F.pow(d, F.lit(1.0 / p)))


def cosine_similarity(a: Column, b: Column) -> Column:
    """Dot product over the product of lengths; null for a zero-length vector."""
    na, nb = norm(a), norm(b)
    return F.when(_valid_pair(a, b) & (na > 0) & (nb > 0), dot(a, b) / (na * nb))


def cosine_distance(a: Column, b: Column) -> Column:
    return F.lit(1.0) - cosine_similarity(a, b)


def sign_hamming(a: Column, b: Column) -> Column:
    """Share of positions where the sign bits (value > 0) differ."""
    diff = _sum_pairs(a, b, lambda x, y: F.when((x > 0) != (y > 0), 1.0).otherwise(0.0))
    return F.when(_valid_pair(a, b) & (F.size(a) > 0), diff / F.size(a))


def as_double_array(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("array<double>")
