"""Exact means rounded half-up.

Averaging doubles and rounding the result can land on the wrong side of a
half-way point, and the result then differs between engines.  Here every
value is quantised to six decimals and summed as an exact decimal; the mean
is rounded with integer arithmetic:

    round_half_up(S / D, d) = sign(S) * ((2 * |S| * 10^d + D) div (2 * D)) / 10^d

with S the sum of the values in millionths and D = count * 10^6 * divisor.
The integer division is exact for any group size, so the result does not
depend on how Spark splits the partial sums across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICRO = 1_000_000


def exact_mean_parts(values: Column | str, name: str) -> list[Column]:
    """Aggregate expressions for the exact sum (in millionths) and the count of ``values``.

    Both are algebraic, so a grouped aggregation combines them map-side
    before the shuffle, whatever the size of a group.
    """
    v = F.col(values) if isinstance(values, str) else values
    micro = (v.try_cast("decimal(26,6)") * F.lit(MICRO)).cast("decimal(38,0)")
    return [F.sum(micro).alias(f"{name}__sum"), F.count(v).alias(f"{name}__n")]


def rounded_mean(name: str, digits: int, divisor: int = 1) -> Column:
    """Half-up rounded mean from the parts made by :func:`exact_mean_parts`; NULL if no values."""
    s = f"`{name}__sum`"
    d = f"(CAST(`{name}__n` AS DECIMAL(38,0)) * CAST({MICRO * divisor} AS DECIMAL(38,0)))"
    scale = 10**digits
    q = f"((abs({s}) * CAST({2 * scale} AS DECIMAL(38,0)) + {d}) div nullif({d} * CAST(2 AS DECIMAL(38,0)), 0))"
    sign = f"(CASE WHEN {s} < 0 THEN -1 ELSE 1 END)"
    return F.expr(f"CAST({sign} * {q} AS DOUBLE) / CAST({scale} AS DOUBLE)").alias(name)


def mean_columns(spec: dict[str, tuple[str, int, int]]) -> tuple[list[Column], list[Column]]:
    """Aggregate parts and final columns for ``{alias: (column, digits, divisor)}``."""
    parts: list[Column] = []
    finals: list[Column] = []
    for alias, (column, digits, divisor) in spec.items():
        parts.extend(exact_mean_parts(column, alias))
        finals.append(rounded_mean(alias, digits, divisor))
    return parts, finals
