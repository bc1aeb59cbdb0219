"""Keeping stored results up to date: silver that follows artist changes, and what a new publish of the marts changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import delivery_date
from cadenza.operators.credits import ARTIST_FIELDS, artist_lookup
from cadenza.operators.differences import row_changes
from cadenza.operators.joins import lookup_join
from cadenza.operators.ranking import rank_within
from cadenza.plans.changes import APPLY_ARTIST_CHANGES_SQL, apply_artist_changes
from cadenza.plans.marts import MART_BUILDERS, MART_INPUTS
from cadenza.plans.silver import SILVER_COLUMNS, SILVER_CTE, enrich, refine
from cadenza.sources.layers import read_layer, write_layer
from cadenza.sources.tables import read_table, scratch_path, stored

REFRESHED_COLUMNS = (
    "artist_id", "id", "name", "popularity", "duration_ms", "release_date", "danceability", "energy", "tempo",
    "release_year", "decade", "artist_name", "artist_followers", "artist_popularity", "artist_genres", "rank_in_decade",
)

# Silver as a full rebuild on the latest artists gives it.
REFRESH_SILVER_AFTER_ARTIST_CHANGES_SQL = f"""
WITH latest_artists AS ({APPLY_ARTIST_CHANGES_SQL}),
{SILVER_CTE.replace("JOIN artists a", "JOIN latest_artists a")}
SELECT {", ".join(REFRESHED_COLUMNS[:-1])},
       CAST(rank() OVER (PARTITION BY decade ORDER BY popularity DESC) AS INTEGER) AS rank_in_decade
FROM silver
"""


def changed_artists(before: DataFrame, after: DataFrame) -> DataFrame:
    """``artist_id, copies, now`` of the artists that differ between two artist tables.

    ``copies`` is how many rows ``before`` had for the id (1 if none), ``now``
    the attributes in ``after``, which holds an id once at most.
    """
    fields = F.struct(*ARTIST_FIELDS)
    old = artist_lookup(before).groupBy("artist_id").agg(F.count(F.lit(1)).alias("copies"), F.min(fields).alias("was"))
    new = artist_lookup(after).select("artist_id", fields.alias("now"))
    both = old.join(new, "artist_id", "full")
    # A missing artist and one without any attribute look the same in silver.
    nothing = F.struct(*(F.lit(None).cast(new.schema["now"].dataType[f].dataType).alias(f) for f in ARTIST_FIELDS))
    differs = ~F.coalesce("was", nothing).eqNullSafe(F.coalesce("now", nothing))
    changed = both.where((F.col("copies") > 1) | differs)
    return changed.select("artist_id", F.coalesce("copies", F.lit(1)).alias("copies"), F.coalesce("now", nothing).alias("now"))


def refresh_artists(silver_root: str, before: DataFrame, after: DataFrame) -> bool:
    """Bring the silver layer in ``silver_root``, built with the artists ``before``, to the artists ``after``.

    Only credits of changed artists get new attributes; the tracks are neither
    read nor validated again.  Credits that several rows of one artist had
    multiplied become one row each.  Ranks are counted anew, as the number of
    rows can change.  The new rows are complete in the shared folder before
    they replace the layer.  Returns False, and writes nothing, if no artist changed.
    """
    spark = before.sparkSession
    changed = stored(changed_artists(before, after), "changed-artists")
    if changed.isEmpty():
        return False
    silver = read_layer(spark, silver_root).drop("rank_in_decade")
    joined = lookup_join(silver, changed, "artist_id", "left")
    fresh = {f: F.when(F.col("copies").isNull(), F.col(f)).otherwise(F.col(f"now.{f}")) for f in ARTIST_FIELDS}
    once = joined.where("copies IS NULL OR copies = 1").withColumns(fresh).select(*silver.columns)
    repeated = joined.where("copies > 1").withColumns(fresh).groupBy(*silver.columns, "copies").agg(F.count(F.lit(1)).alias("__n"))
    repeated = repeated.withColumn("__n", F.explode(F.sequence(F.lit(1), F.expr("__n div copies")))).select(*silver.columns)
    rows = rank_within(stored(once.unionByName(repeated), "silver-rows"), "decade", "popularity", "rank_in_decade")
    rows = rows.select(*(c for c in SILVER_COLUMNS if c in rows.columns))
    write_layer(stored(rows, "silver-refreshed"), silver_root, replace="all")
    return True


def refresh_silver_after_artist_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Build silver, merge the change feed into the stored artists, and let the stored silver follow."""
    root = root or scratch_path(spark, "refreshed")
    tracks, artists = (read_table(spark, tables_dir, name) for name in ("tracks", "artists"))
    schema = refine(tracks, artists, f"{root}/silver").schema
    refresh_artists(f"{root}/silver", artists, apply_artist_changes(spark, tables_dir, f"{root}/artists"))
    return read_layer(spark, f"{root}/silver", schema=schema).select(*REFRESHED_COLUMNS)


def store_marts(silver: DataFrame, folder: str) -> None:
    """The four marts over the given silver rows as Parquet datasets in ``folder``."""
    for name, build in MART_BUILDERS.items():
        build(silver).write.parquet(f"{folder}/{name}")


def mart_run_diff(
    spark: SparkSession, tables_dir: str, before: dt.date | None = None, after: dt.date | None = None, root: str | None = None
) -> DataFrame:
    """How many rows each mart gained and lost between the publishes of two delivery dates.

    A publish covers all tracks delivered up to its date.  The default is the
    latest date against the one before it.  The rows themselves are stored in
    ``<root>/changes/<mart>``, where ``added`` tells gained from lost ones.
    """
    root = root or scratch_path(spark, "mart-runs")
    tracks, artists = (read_table(spark, tables_dir, name) for name in ("tracks", "artists"))
    latest = [r[0] for r in tracks.select(delivery_date().alias("d")).distinct().orderBy(F.col("d").desc()).limit(2).collect()]
    dates = {"before": before or (latest[1] if len(latest) > 1 else None), "after": after or (latest[0] if latest else None)}
    # Each silver row comes from one delivered row, so both publishes take theirs from the same silver.
    last = max((d for d in dates.values() if d), default=None)
    silver = enrich(tracks.where(delivery_date() <= F.lit(last).cast("date")), artists, run_date=None, rank=False)
    silver = stored(silver.select(*MART_INPUTS, delivery_date().alias("delivered")), "silver-for-marts")
    for run, date in dates.items():
        store_marts(silver.where(F.col("delivered") <= F.lit(date).cast("date")).drop("delivered"), f"{root}/{run}")
    counts = []
    for name in MART_BUILDERS:
        old, new = (spark.read.parquet(f"{root}/{run}/{name}") for run in dates)
        row_changes(old, new).write.parquet(f"{root}/changes/{name}")
        changes = spark.read.parquet(f"{root}/changes/{name}").agg(F.count_if("added"), F.count_if(~F.col("added"))).first()
        counts.append((name, old.count(), new.count(), *changes))
    return spark.createDataFrame(counts, "mart string, rows_before bigint, rows_after bigint, rows_added bigint, rows_removed bigint")
