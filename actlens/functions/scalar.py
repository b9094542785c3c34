"""Scalar column expressions: labels, scoring and hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_MASK = (1 << 53) - 1
_TWO_POW_53 = float(1 << 53)


def binary_label(score: Column, threshold: float = 0.5) -> Column:
    """1.0 when score > threshold, else 0.0; NaN gives 0.0 and NULL stays NULL."""
    return (F.when(score.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(score), F.lit(0.0))
            .when(score > F.lit(threshold), F.lit(1.0))
            .otherwise(F.lit(0.0)))


def three_class_label(score: Column, low: float = 0.5, high: float = 1.0) -> Column:
    """0.0 below ``low``, 1.0 in the closed range [low, high], 2.0 otherwise (NaN too)."""
    return (F.when(score.isNull(), F.lit(None).cast("double"))
            .when(F.isnan(score), F.lit(2.0))
            .when(score < F.lit(low), F.lit(0.0))
            .when(score <= F.lit(high), F.lit(1.0))
            .otherwise(F.lit(2.0)))


def linear_score(features: Column, weights: Sequence[float]) -> Column:
    """``w[0] + sum(x[i] * w[i + 1])``: the bias comes first."""
    bias, rest = float(weights[0]), [float(w) for w in weights[1:]]
    w = F.array(*[F.lit(v) for v in rest])
    products = F.zip_with(features, w, lambda x, y: x * y)
    return F.lit(bias) + F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(z: Column) -> Column:
    """``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def uniform_hash(*cols: Column) -> Column:
    """A value in [0, 1) that depends only on the inputs, not on partitioning."""
    h = F.xxhash64(*cols)
    return (h.bitwiseAND(F.lit(_MANTISSA_MASK))).cast("double") / F.lit(_TWO_POW_53)


_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_DOTTED = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_to_long(ip: Column) -> Column:
    """``a*16777216 + b*65536 + c*256 + d`` for a dotted IPv4 text, else NULL.

    One regex validates the text; the parts then come from a plain split.
    """
    parts = F.split(ip, r"\.", 4)
    value = (parts[0].cast("bigint") * 16777216 + parts[1].cast("bigint") * 65536
             + parts[2].cast("bigint") * 256 + parts[3].cast("bigint"))
    return F.when(ip.rlike(_DOTTED), value)
