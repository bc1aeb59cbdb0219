"""Versions of tracks across deliveries.

A track id comes back in later deliveries.  Versions are ordered by
``exported_at`` (NULL lowest), then by delivery date; the greatest is the
current one.  "Greatest version per id" is a max over a struct whose leading
fields are the ordering keys: an ordinary aggregate, combined map-side before
the shuffle, so the result does not depend on the order deliveries are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.casts import lenient_integer
from cadenza.functions.dates import delivery_date
from cadenza.operators.quality import RULE_COLUMNS, first_failed_rule

VERSION_KEYS = ("exported_at", "year", "month", "day")


def version_key() -> Column:
    """Struct ordering versions: exported_at (NULL lowest), then delivery date."""
    return F.struct(*[F.col(c) for c in VERSION_KEYS])


def latest_versions(df: DataFrame, key: str = "id") -> DataFrame:
    """One row per non-NULL ``key``: the greatest version, all columns unchanged.

    Ties on the version key resolve to the greatest remaining column values,
    so repeated runs pick the same row.
    """
    rest = [c for c in df.columns if c not in VERSION_KEYS and c != key]
    packed = F.struct(*[F.col(c) for c in VERSION_KEYS], *[F.col(c) for c in rest])
    best = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(packed).alias("__v"))
    return best.select(key, *[F.col(f"__v.{c}").alias(c) for c in VERSION_KEYS + tuple(rest)]).select(*df.columns)


def version_profile(tracks: DataFrame) -> DataFrame:
    """Track ids delivered more than once: rows, repeats, deliveries, date range, popularity texts."""
    rows = tracks.where(F.col("id").isNotNull())
    grouped = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("__n"))
    day = delivery_date()
    return (
        grouped.groupBy("id")
        .agg(
            F.sum("__n").cast("bigint").alias("nb_rows"),
            (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("nb_repeats"),
            F.countDistinct("year", "month", "day").alias("nb_deliveries"),
            F.min(day).alias("first_delivery"),
            F.max(day).alias("last_delivery"),
            F.countDistinct("popularity").alias("nb_popularity_values"),
        )
        .where(F.col("nb_rows") >= 2)
    )


def new_ids_per_day(tracks: DataFrame) -> DataFrame:
    """Per delivery date: rows, first-seen ids and ids delivered on an earlier date too."""
    day = delivery_date()
    rows = tracks.groupBy(day.alias("delivery_date")).agg(F.count(F.lit(1)).alias("nb_rows"))
    pairs = tracks.where(F.col("id").isNotNull()).select("id", day.alias("delivery_date")).distinct()
    first = pairs.withColumn("__first", F.min("delivery_date").over(Window.partitionBy("id")))
    per_day = first.groupBy("delivery_date").agg(
        F.count_if(F.col("delivery_date") == F.col("__first")).alias("nb_new_ids"),
        F.count_if(F.col("delivery_date") > F.col("__first")).alias("nb_redelivered_ids"),
    )
    return rows.join(per_day, "delivery_date", "left").select(
        "delivery_date",
        "nb_rows",
        F.coalesce("nb_new_ids", F.lit(0)).alias("nb_new_ids"),
        F.coalesce("nb_redelivered_ids", F.lit(0)).alias("nb_redelivered_ids"),
    )


def lag_hours() -> Column:
    """Whole hours (rounded down) from exported_at to midnight UTC of the delivery date."""
    midnight_micros = F.unix_date(delivery_date()).cast("bigint") * F.lit(86_400_000_000)
    return F.floor((midnight_micros - F.unix_micros("exported_at")) / F.lit(3_600_000_000)).cast("bigint")


def late_rows(tracks: DataFrame, max_lag_days: int = 3) -> DataFrame:
    """Rows that landed more than ``max_lag_days`` days after they were exported."""
    return (
        tracks.where(F.col("exported_at").isNotNull())
        .select("id", "exported_at", delivery_date().alias("delivery_date"), lag_hours().alias("lag_hours"))
        .where(F.col("lag_hours") > 24 * max_lag_days)
    )


def out_of_order(tracks: DataFrame) -> DataFrame:
    """Rows arriving after a newer version of their id had been delivered on an earlier date."""
    rows = tracks.where(F.col("id").isNotNull() & F.col("exported_at").isNotNull()).select(
        "id", delivery_date().alias("delivery_date"), "exported_at"
    )
    per_day = rows.groupBy("id", "delivery_date").agg(F.max("exported_at").alias("__day_max"))
    earlier = Window.partitionBy("id").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    before = per_day.select("id", "delivery_date", F.max("__day_max").over(earlier).alias("newest_before"))
    return (
        rows.join(before, ["id", "delivery_date"])
        .where(F.col("exported_at") < F.col("newest_before"))
        .select("id", "delivery_date", "exported_at", "newest_before")
    )


def popularity_changes(tracks: DataFrame) -> DataFrame:
    """Oldest and newest readable popularity of ids with two or more such versions."""
    pop = lenient_integer("popularity", "int")
    rows = tracks.where(F.col("id").isNotNull()).withColumn("__p", pop).where(F.col("__p").isNotNull())
    key = version_key()
    out = rows.groupBy("id").agg(
        F.min_by("__p", key).alias("first_popularity"),
        F.max_by("__p", key).alias("last_popularity"),
        F.count(F.lit(1)).alias("nb_versions"),
    )
    return out.where(F.col("nb_versions") >= 2).select(
        "id",
        "first_popularity",
        "last_popularity",
        (F.col("last_popularity") - F.col("first_popularity")).alias("delta"),
        "nb_versions",
    )


def lost_versions(tracks: DataFrame) -> DataFrame:
    """``id, reason, newest_delivery, last_valid_delivery`` of ids whose newest version fails validation.

    Newest version and last valid delivery are maxima of one aggregation, so
    the tracks are shuffled once.
    """
    checked = tracks.where(F.col("id").isNotNull()).select(*RULE_COLUMNS, *VERSION_KEYS)
    checked = checked.select("id", *VERSION_KEYS, first_failed_rule().alias("reason"), delivery_date().alias("delivery"))
    newest = checked.groupBy("id").agg(
        F.max(F.struct(*VERSION_KEYS, "delivery", "reason")).alias("newest"),
        F.max(F.when(F.col("reason").isNull(), F.col("delivery"))).alias("last_valid_delivery"),
    )
    return newest.where("newest.reason IS NOT NULL").select(
        "id", "newest.reason", F.col("newest.delivery").alias("newest_delivery"), "last_valid_delivery"
    )


def release_lags(current: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per decade, the days from release to first delivery: count, least, median, greatest and mean.

    Only tracks whose ``release_date`` is a real date written in full count.
    Lags are whole days, so the median is read off a small table of tracks per
    decade and lag instead of a sorted decade.
    """
    full = F.when(F.col("release_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~F.col("release_date").startswith("0000"), F.col("release_date"))
    released = current.select("id", "decade", full.try_cast("date").alias("released")).where(F.col("released").isNotNull())
    first = tracks.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(delivery_date()).alias("first"))
    lags = released.join(first, "id").groupBy("decade", F.datediff("first", "released").alias("lag")).agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("decade").orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)
    lags = lags.select("*", F.sum("n").over(upto).alias("upto"), F.sum("n").over(Window.partitionBy("decade")).alias("all"))
    return lags.groupBy("decade").agg(
        F.sum("n").alias("nb_tracks"),
        F.min("lag").alias("min_lag_days"),
        F.min(F.when(F.col("upto") * 2 >= F.col("all"), F.col("lag"))).alias("median_lag_days"),
        F.max("lag").alias("max_lag_days"),
        (F.sum(F.col("lag") * F.col("n")) / F.sum("n")).alias("avg_lag_days"),
    )
