"""Genres ranked on the catalogue as it stood at the end of every delivery week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import delivery_date
from cadenza.functions.means import MICRO, rounded_mean
from cadenza.operators.credits import genre_tokens
from cadenza.operators.graph import artist_set
from cadenza.operators.quality import RULE_COLUMNS, is_valid
from cadenza.operators.typed import cast_tracks
from cadenza.operators.versions import VERSION_KEYS
from cadenza.sources.tables import stored


def standing_versions(tracks: DataFrame) -> DataFrame:
    """Valid versions with the weeks they stood in the catalogue: ``from_week`` up to, not including, ``to_week`` (NULL: still).

    A version stands from the week that delivers it, unless a newer one came
    earlier, until the week that delivers a newer one, valid or not.
    """
    week = F.date_trunc("week", delivery_date()).cast("date")
    rows = tracks.where("id IS NOT NULL").select(*RULE_COLUMNS, *VERSION_KEYS, "id_artists", week.alias("week"))
    rows = cast_tracks(rows.withColumn("valid", is_valid()))
    newest = rows.groupBy("id", "week").agg(F.max(F.struct(*VERSION_KEYS, "valid", "popularity", "id_artists")).alias("v"))
    order = Window.partitionBy("id").orderBy("week")
    newest = newest.withColumn("v", F.max("v").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    changed = newest.withColumn("was", F.lag("v").over(order)).where("NOT v <=> was")
    stands = changed.select("id", "v.valid", "v.popularity", "v.id_artists", F.col("week").alias("from_week"), F.lead("week").over(order).alias("to_week"))
    return stands.where("valid").drop("valid")


def genre_ranking(tracks: DataFrame, artists: DataFrame, min_tracks: int = 50) -> DataFrame:
    """``week_start, genre, nb_tracks, avg_popularity, position, previous_position`` for every week from the first delivery to the last.

    A track's genres are those of all artists it credits.  Each version adds to
    its genres in the week it appears and is taken off in the week it goes, so
    the work grows with the versions, not with tracks times weeks.
    """
    versions = stored(standing_versions(tracks), "standing-versions")
    credits = versions.withColumn("artist_id", F.explode(artist_set())).drop("id_artists")
    genres = genre_tokens(artists).select(F.col("id").alias("artist_id"), "genre").distinct()
    tagged = credits.join(genres, "artist_id").drop("artist_id").distinct()
    steps = F.array(
        F.struct(F.col("from_week").alias("week_start"), F.lit(1).alias("n"), F.col("popularity").alias("p")),
        F.struct(F.col("to_week").alias("week_start"), F.lit(-1).alias("n"), (-F.col("popularity")).alias("p")),
    )
    steps = tagged.select("genre", F.inline(steps)).where("week_start IS NOT NULL")
    steps = stored(steps.groupBy("genre", "week_start").agg(F.sum("n").alias("n"), F.sum("p").alias("p")), "genre-weeks")

    last = tracks.agg(F.date_trunc("week", F.max(delivery_date())).cast("date")).first()[0]
    every_week = F.sequence("first", F.lit(last).cast("date"), F.expr("INTERVAL 7 DAYS"))
    weeks = steps.groupBy("genre").agg(F.min("week_start").alias("first")).select("genre", F.explode(every_week).alias("week_start"))
    order = Window.partitionBy("genre").orderBy("week_start")
    sums = weeks.join(steps, ["genre", "week_start"], "left").select(
        "genre",
        "week_start",
        F.sum(F.coalesce("n", F.lit(0))).over(order).alias("nb_tracks"),
        (F.sum(F.coalesce("p", F.lit(0))).over(order) * MICRO).cast("decimal(38,0)").alias("avg_popularity__sum"),
    )
    means = sums.where(F.col("nb_tracks") >= min_tracks).withColumn("avg_popularity__n", F.col("nb_tracks"))
    means = means.select("week_start", "genre", "nb_tracks", rounded_mean("avg_popularity", 2))
    place = F.row_number().over(Window.partitionBy("week_start").orderBy(F.col("avg_popularity").desc(), "genre"))
    ranked = means.withColumn("position", place)
    before = F.when(F.date_add(F.lag("week_start").over(order), 7) == F.col("week_start"), F.lag("position").over(order))
    return ranked.withColumn("previous_position", before)
