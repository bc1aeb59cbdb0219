"""Skew-aware equi-joins of a large fact side with a lookup table.

Credits are heavily skewed: one artist can hold a tenth (or a third) of all
rows, and every uncredited track shares the key ''.  A plain sort-merge join
sends all rows of such a key to one task.  :func:`lookup_join` therefore

1. broadcasts the lookup side when its row count, checked first, is within a
   bound, so the fact side is never shuffled at all; otherwise
2. finds the hot keys from a sample of the fact side (a bounded list), spreads
   the fact rows of those keys (and NULL keys) over ``salts`` sub-keys, and
   copies the lookup rows of the hot keys once per sub-key.  The join then
   runs on (key, salt), so no task receives more than a slice of a hot key.

Results equal ``facts.join(lookup, key, how)`` for 'left', 'inner',
'left_semi' and 'left_anti'.  A streaming fact side cannot be sampled, so
beyond the broadcast bound it joins the lookup table by a plain shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "__salt"
# Session setting bounding the row count of a broadcast lookup table.
BROADCAST_ROWS_SETTING = "spark.cadenza.lookup.broadcastMaxRows"


def hot_keys(
    facts: DataFrame, key: str, share: float = 0.001, fraction: float = 0.01, seed: int = 7
) -> list:
    """Keys holding at least ``share`` of a sample of ``facts``; at most ``1/share`` keys."""
    sampled = facts.select(key).sample(fraction=fraction, seed=seed)
    total = sampled.count()
    if total == 0:
        return []
    limit = max(1, int(1 / share))
    threshold = max(2, int(share * total))
    rows = (
        sampled.where(F.col(key).isNotNull())
        .groupBy(key)
        .count()
        .where(F.col("count") >= threshold)
        .orderBy(F.col("count").desc())
        .limit(limit)
        .collect()
    )
    return [r[key] for r in rows]


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "left",
    *,
    broadcast_max_rows: int | None = None,
    hot_share: float = 0.001,
    salts: int = 64,
    sample_fraction: float = 0.01,
    lookup_rows: int | None = None,
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on the column ``key`` present in both.

    ``broadcast_max_rows`` defaults to the session setting
    ``spark.cadenza.lookup.broadcastMaxRows`` (1,000,000 when unset).
    ``lookup_rows`` is a known upper bound of the lookup's row count; when
    given, the lookup is not counted again.
    """
    if broadcast_max_rows is None:
        broadcast_max_rows = int(facts.sparkSession.conf.get(BROADCAST_ROWS_SETTING, "1000000"))
    rows = lookup.count() if lookup_rows is None else lookup_rows
    if rows <= broadcast_max_rows:
        return facts.join(F.broadcast(lookup), key, how)
    if facts.isStreaming:
        return facts.join(lookup, key, how)
    hot = hot_keys(facts, key, hot_share, sample_fraction)
    if not hot:
        return facts.join(lookup, key, how)
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    spread = is_hot | F.col(key).isNull()
    salted_facts = facts.withColumn(
        SALT, F.when(spread, F.pmod(F.monotonically_increasing_id(), F.lit(salts))).otherwise(F.lit(0))
    )
    salted_lookup = lookup.withColumn(
        SALT,
        F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))),
    )
    return salted_facts.join(salted_lookup, [key, SALT], how).drop(SALT)
