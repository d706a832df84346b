"""Array expressions over logit vectors: arg-max, log-sum-exp and softmax.

All are written with built-in higher-order functions so they stay in the JVM
and are safe for logits in the thousands (every exponent is shifted by the
row maximum).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def argmax(z: Column) -> Column:
    """0-based position of the largest entry; ties go to the lowest position."""
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def _shifted_sum(z: Column) -> Column:
    m = F.array_max(z)
    return F.aggregate(z, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m))


def logsumexp(z: Column) -> Column:
    """ln(sum_k exp(z_k)) computed without overflow."""
    return F.array_max(z) + F.log(_shifted_sum(z))


def softmax(z: Column) -> Column:
    """exp(z_k - max z) / sum_j exp(z_j - max z), position by position."""
    m = F.array_max(z)
    s = _shifted_sum(z)
    return F.transform(z, lambda x: F.exp(x - m) / s)


def cross_entropy(z: Column, y: Column) -> Column:
    """Row loss ln(sum exp z) - z_y for a 0-based class index ``y``."""
    return logsumexp(z) - F.element_at(z, (y + 1).cast("int"))
