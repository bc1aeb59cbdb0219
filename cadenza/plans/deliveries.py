"""Stored catalogue that can take a delivery back, and take its corrected version in.

The deliveries are kept as they came, one partition for each date.  What rests
on them - current tracks, silver and the four marts - is brought up to date for
the tracks of one delivery only.  These are worked out from all deliveries that
stand, so a step that is repeated after a stop gives the same result.  The
delivery's own partition changes last and marks the end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import delivery_date
from cadenza.operators.ranking import rank_within
from cadenza.operators.versions import latest_versions, version_key
from cadenza.plans.marts import publish
from cadenza.plans.silver import SILVER_COLUMNS, enrich, refine
from cadenza.sources.layers import read_layer, write_date, write_layer
from cadenza.sources.snapshots import read_snapshot, write_snapshot
from cadenza.sources.tables import read_table, scratch_path, small_enough, stored

# Track ids of one delivery that are broadcast; beyond that they are joined by a shuffle.
MAX_IDS = 2_000_000

WITHDRAW_DELIVERY_SQL = """
WITH versions AS (
  SELECT DISTINCT id, exported_at, make_date(year, month, day) AS delivery FROM tracks WHERE id IS NOT NULL),
withdrawn AS (SELECT max(make_date(year, month, day)) AS date FROM tracks),
newest AS (
  SELECT * FROM versions
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, delivery DESC) = 1),
standing AS (
  SELECT * FROM versions WHERE delivery <> (SELECT date FROM withdrawn)
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, delivery DESC) = 1)
SELECT n.id,
       CASE WHEN s.id IS NULL THEN 'removed' WHEN n.delivery = (SELECT date FROM withdrawn) THEN 'restored'
            ELSE 'kept' END AS outcome,
       s.delivery AS standing_delivery, s.exported_at AS standing_exported_at
FROM newest n LEFT JOIN standing s ON s.id = n.id
WHERE n.id IN (SELECT id FROM versions WHERE delivery = (SELECT date FROM withdrawn))
"""


def build(tracks: DataFrame, artists: DataFrame, root: str, database: str) -> None:
    """Store the deliveries in ``root`` with current tracks, silver and marts over all of them."""
    write_layer(tracks, f"{root}/deliveries", replace="all")
    write_snapshot(latest_versions(tracks), f"{root}/current")
    publish(refine(tracks, artists, f"{root}/silver"), database, f"{root}/marts")


def _follow(standing: DataFrame, ids: DataFrame, artists: DataFrame, root: str, database: str) -> None:
    """Bring current tracks, silver and marts in ``root`` to the ``standing`` deliveries, which changed for ``ids`` only."""
    spark = standing.sparkSession
    versions = stored(standing.join(ids, "id", "left_semi").select(*standing.columns), "standing-versions")
    others = read_snapshot(spark, f"{root}/current").join(ids, "id", "left_anti")
    write_snapshot(others.unionByName(latest_versions(versions)), f"{root}/current")
    fresh = enrich(versions, artists, rank=False)
    others = read_layer(spark, f"{root}/silver", schema=fresh.schema).join(ids, "id", "left_anti").select(*fresh.columns)
    rows = stored(others.unionByName(fresh).drop("rank_in_decade"), "silver-rows")
    ranked = rank_within(rows, "decade", "popularity", "rank_in_decade")
    write_layer(ranked.select(*(c for c in SILVER_COLUMNS if c in ranked.columns)), f"{root}/silver", replace="all")
    publish(rows, database, f"{root}/marts")


def _split(spark: SparkSession, root: str, date: dt.date) -> tuple[DataFrame, DataFrame]:
    """The stored rows of one delivery, and those of all others."""
    day = (F.col("year") == date.year) & (F.col("month") == date.month) & (F.col("day") == date.day)
    # The current tracks have the same columns, also where no delivery has rows.
    tracks = read_layer(spark, f"{root}/deliveries", schema=read_snapshot(spark, f"{root}/current").schema)
    return tracks.where(day), tracks.where(~day)


def _ids(rows: DataFrame) -> DataFrame:
    return small_enough(stored(rows.select("id").where(F.col("id").isNotNull()).distinct(), "delivered-ids"), MAX_IDS)


def withdraw(spark: SparkSession, artists: DataFrame, root: str, database: str, date: dt.date) -> DataFrame:
    """Take the delivery of ``date`` out of everything stored in ``root``; one row for each track id that it held.

    ``outcome`` is ``removed`` if no other delivery has the track, ``restored``
    if another version takes the place of the withdrawn one, and ``kept`` if
    the newest version came from elsewhere anyway.  The version that stands is
    given by its delivery and export time.  A date without rows, or one that
    was withdrawn before, gives no rows and changes nothing.
    """
    gone, standing = _split(spark, root, date)
    ids = _ids(gone)
    versions = gone.withColumn("gone", F.lit(True)).unionByName(standing.withColumn("gone", F.lit(False)))
    newest = versions.join(ids, "id", "left_semi").groupBy("id").agg(
        F.max(F.when(F.col("gone"), version_key())).alias("was"), F.max(F.when(~F.col("gone"), version_key())).alias("now")
    )
    outcome = F.when(F.col("now").isNull(), "removed").when(F.col("was") > F.col("now"), "restored").otherwise("kept")
    report = stored(
        newest.select(
            "id",
            outcome.alias("outcome"),
            F.make_date("now.year", "now.month", "now.day").alias("standing_delivery"),
            F.col("now.exported_at").alias("standing_exported_at"),
        ),
        "withdrawn",
    )
    if not gone.isEmpty():
        _follow(standing, ids, artists, root, database)
        write_date(gone.limit(0), f"{root}/deliveries", date)
    return report


def deliver(rows: DataFrame, artists: DataFrame, root: str, database: str, date: dt.date) -> None:
    """Merge ``rows`` as the delivery of ``date`` into everything stored in ``root``, in place of what that date held."""
    gone, others = _split(rows.sparkSession, root, date)
    rows = stored(rows.select(*others.columns), "delivery")
    _follow(others.unionByName(rows), _ids(gone.select("id").unionByName(rows.select("id"))), artists, root, database)
    write_date(rows, f"{root}/deliveries", date)


def withdraw_delivery(
    spark: SparkSession, tables_dir: str, date: dt.date | None = None, root: str | None = None, database: str = "cadenza_standing"
) -> DataFrame:
    """Build the stored catalogue from all deliveries, then withdraw one of them, by default the latest."""
    root = root or scratch_path(spark, "standing")
    tracks, artists = (read_table(spark, tables_dir, name) for name in ("tracks", "artists"))
    build(tracks, artists, root, database)
    date = date or tracks.agg(F.max(delivery_date())).first()[0] or dt.date.min
    return withdraw(spark, artists, root, database, date)
