"""Column expressions shared by the operators.

All of them are built from native Spark SQL functions, so they compile into
whole-stage code and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)

#: Plain decimal numbers; casts also take forms such as ``3d`` and ``0x1p3``.
DOUBLE_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def sigmoid(margin: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-x))``; NULL stays NULL.

    ``exp`` overflows to +inf for margins below about -709, which gives
    ``1 / inf = 0``; large positive margins give ``1 / (1 + 0) = 1``. Neither
    raises, so extreme margins are safe.
    """
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def classify(probability: Column, threshold: float = 0.5, inclusive: bool = True) -> Column:
    """Class 1 when the probability passes the threshold, else 0 (NULL gives 0)."""
    passed = probability >= F.lit(threshold) if inclusive else probability > F.lit(threshold)
    return F.when(passed, F.lit(1)).otherwise(F.lit(0)).cast("int")


def seeded_uniform(seed: int, cols: Iterable[Column | str]) -> Column:
    """A uniform double in [0, 1) that depends only on the seed and the values.

    The top 53 bits of a 64-bit xxhash of (seed, values) scaled by 2^-53, so
    the draw is the same on every rerun and under any partitioning. The hash
    skips NULLs, so it also takes which values are NULL.
    """
    values = [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(F.lit(int(seed)), *values, F.array(*[v.isNull() for v in values]))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def dot(a: Column, b: Column) -> Column:
    """Dot product of two double arrays over their common length; NULL if either is NULL."""
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.aggregate(
        F.filter(products, lambda p: p.isNotNull()), F.lit(0.0), lambda acc, p: acc + p
    )


def dot_fixed(a: Column, b: Column, length: int) -> Column:
    """Dot product over the first ``length`` positions, as one arithmetic expression.

    Same value as ``dot`` for arrays of at most ``length`` elements (a
    missing or NULL element adds nothing, products are added in position
    order from 0.0), but without lambda functions, so it compiles into the
    surrounding generated code. NULL if either array is NULL.
    """
    total: Column = F.lit(0.0)
    for i in range(length):
        total = total + F.coalesce(F.get(a, i) * F.get(b, i), F.lit(0.0))
    return F.when(a.isNotNull() & b.isNotNull(), total)


def factor_score(
    mu: float | Column, pu: Column, bu: Column, qi: Column, bi: Column, length: int | None = None
) -> Column:
    """Biased factor prediction ``mu + Bu + Bi + Pu.Qi``; missing parts count as 0.

    With ``length`` (the model's rank) the dot product is the fixed-length
    expression; otherwise a lambda over the arrays.
    """
    mu_col = mu if isinstance(mu, Column) else F.lit(float(mu))
    product = dot_fixed(pu, qi, length) if length is not None else dot(pu, qi)
    return (
        mu_col
        + F.coalesce(bu, F.lit(0.0))
        + F.coalesce(bi, F.lit(0.0))
        + F.coalesce(product, F.lit(0.0))
    )


def shortest_decimal(value: Column) -> Column:
    """Text of a number: whole numbers without a decimal point, others in the
    shortest decimal form that reads back to the same double.

    Spark prints doubles in shortest round-trip form, switching to E notation
    below 1e-3 and from 1e7 on; there the same digits are written out around
    the decimal point.
    """
    d = value.cast("double")
    whole = (F.abs(d) < F.lit(1e15)) & (d == F.floor(d))
    text = d.cast("string")
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, r"^-?([0-9.]+)E", 1), r"\.0$", ""), r"\.", "")
    exponent = F.regexp_extract(text, r"E(-?[0-9]+)$", 1).try_cast("int")
    left = exponent + F.lit(1)  # digits before the decimal point
    written = (
        F.when(exponent < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -left), digits))
        .when(F.length(digits) <= left, F.rpad(digits, left, F.lit("0")))
        .otherwise(F.concat(F.substr(digits, F.lit(1), left), F.lit("."), F.substr(digits, left + F.lit(1))))
    )
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(whole, d.cast("long").cast("string"))
        .when(exponent.isNotNull(), F.concat(F.when(d < 0, F.lit("-")).otherwise(F.lit("")), written))
        .otherwise(text)
    )
