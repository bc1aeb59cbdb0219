"""Ranks, top-k lists and pages.

Ranking silver rows by popularity within a decade with a window function
would sort each decade in one task, and a decade can hold a third of all
rows.  Popularity is an integer in 0..100 after validation, so
:func:`rank_within` counts rows per (group, score) instead - a tiny table -
derives each score's rank from the counts of higher scores, and broadcasts
that table back.  Top-k lists use ``orderBy().limit()``, which Spark runs as
a per-partition top-k merged in one task (``TakeOrderedAndProject``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_within(
    df: DataFrame,
    group: str,
    score: str,
    out: str = "rank",
    *,
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same ``group`` (NULL is a group) with a higher ``score``.

    Ties share a rank and leave a gap after them, as SQL ``rank()`` does.
    The (group, score) histogram is counted from ``df``, or given as
    ``histogram`` with columns ``group, score, __n`` when a cheaper source
    knows the counts.  It is always broadcast: scores are whole numbers from
    0 to 100 and years have four digits, so it has about 100,000 rows at most,
    however many rows are ranked.
    """
    hist = df.groupBy(group, score).agg(F.count(F.lit(1)).alias("__n")) if histogram is None else histogram
    higher = Window.partitionBy(group).orderBy(F.col(score).desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = hist.select(
        F.col(group).alias("__g"),
        F.col(score).alias("__s"),
        (F.coalesce(F.sum("__n").over(higher), F.lit(0)) + 1).cast("int").alias(out),
    )
    joined = df.join(
        F.broadcast(ranks),
        df[group].eqNullSafe(ranks["__g"]) & df[score].eqNullSafe(ranks["__s"]),
        "left",
    )
    return joined.drop("__g", "__s")


def asc(name: str) -> Column:
    return F.col(name).asc_nulls_last()


def desc(name: str) -> Column:
    return F.col(name).desc_nulls_last()


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order`` (a per-partition top-k merged in one task)."""
    return df.orderBy(*order).limit(k)


def with_positions(df: DataFrame, order: Sequence[Column], limit: int | None = None) -> DataFrame:
    """Add 1-based ``position`` in ``order``; ``limit`` keeps only the first rows first.

    Intended for bounded results (marts, top-k lists): the numbering window
    has no partition key.
    """
    if limit is not None:
        df = df.orderBy(*order).limit(limit)
    w = Window.orderBy(*order)
    return df.withColumn("position", F.row_number().over(w))


def paginate(df: DataFrame, order: Sequence[Column], page: int = 1, size: int = 10) -> DataFrame:
    """One page of a bounded result: ``position``, ``total`` and the row's columns.

    ``page`` must be >= 1 and ``size`` in 1..100.  Pages past the end are
    empty; pages 1, 2, ... concatenate to the whole ordered result.
    """
    if not isinstance(page, int) or isinstance(page, bool) or page < 1:
        raise ValueError(f"page must be an integer >= 1, got {page!r}")
    if not isinstance(size, int) or isinstance(size, bool) or not 1 <= size <= 100:
        raise ValueError(f"size must be an integer in 1..100, got {size!r}")
    numbered = df.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy()).cast("bigint").alias("total"),
        *df.columns,
    )
    first = (page - 1) * size + 1
    return numbered.where(F.col("position").between(first, page * size))


def top_n_per_group(df: DataFrame, group: str, order: Sequence[Column], n: int) -> DataFrame:
    """First ``n`` rows of each group with their ``position``.

    ``row_number() <= n`` lets Spark insert a partial per-group limit before
    the shuffle, so a hot group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= n)
