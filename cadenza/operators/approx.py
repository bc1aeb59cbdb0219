"""Approximate summaries with stated error bounds, and heavy hitters.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and quantiles
use Greenwald-Khanna summaries (``percentile_approx``); both are partial
aggregates merged across tasks, so their memory per group is fixed however
large the group grows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketches: 1%, so a 5% bound holds at five deviations.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: 1 / 10000 of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: str, value, nb_rows: str = "nb_rows", out: str = "approx") -> DataFrame:
    """Exact row count and a HyperLogLog++ estimate of distinct ``value`` per group."""
    return df.groupBy(group).agg(
        F.count(F.lit(1)).alias(nb_rows), F.approx_count_distinct(value, DISTINCT_RSD).alias(out)
    )


def approx_quantiles(df: DataFrame, group: str, value: str, percents: Sequence[int]) -> DataFrame:
    """Exact count and approximate quantiles (values present in the data) per group."""
    probs = F.array(*[F.lit(p / 100.0) for p in percents])
    q = F.percentile_approx(value, probs, QUANTILE_ACCURACY)
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return out.select(group, "n", *[F.col("__q")[i].alias(f"q{p}") for i, p in enumerate(percents)])


def heavy_hitters(tokens: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of all rows, with their counts and the total.

    Counts are exact, combined map-side per value.  The per-value counts are
    kept in memory once; the total is their sum, brought back as one number.
    """
    counts = tokens.groupBy(column).agg(F.count(F.lit(1)).alias("est_count")).persist()
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.where(F.col("est_count") >= F.lit(total) * F.lit(share)).withColumn(
        "total", F.lit(total).cast("bigint")
    )
