"""Matching near-identical titles and artist names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.lists import ordered_pairs
from cadenza.functions.text import normalised
from cadenza.operators.graph import artist_set


def duplicate_recordings(tracks: DataFrame) -> DataFrame:
    """Groups of two or more track ids with the same normalised title, artist set and duration second."""
    keyed = tracks.select(
        "id",
        normalised("name").alias("norm_name"),
        F.array_join(artist_set(), ",").alias("artist_set"),
        F.expr("duration_ms div 1000").cast("bigint").alias("duration_sec"),
    )
    return _groups(keyed, ["norm_name", "artist_set", "duration_sec"])


def _groups(keyed: DataFrame, keys: list[str]) -> DataFrame:
    counted = keyed.groupBy(*keys).agg(F.countDistinct("id").alias("nb_ids"))
    multi = counted.where(F.col("nb_ids") >= 2)
    members = keyed.join(multi.select(*keys), keys, "left_semi")
    return members.groupBy(*keys).agg(
        F.countDistinct("id").alias("nb_ids"), F.array_sort(F.collect_set("id")).alias("ids")
    )


def name_collisions(artists: DataFrame) -> DataFrame:
    """Normalised artist names held by two or more distinct ids."""
    keyed = artists.where(F.col("name").isNotNull()).select("id", normalised("name").alias("norm_name"))
    keyed = keyed.where(F.col("norm_name") != "").distinct()
    return _groups(keyed, ["norm_name"])


def genre_pairs(tokens: DataFrame, min_artists: int = 5) -> DataFrame:
    """Pairs of different genres listed on the same artist ids, shared by ``min_artists`` ids or more."""
    per_artist = tokens.groupBy("id").agg(F.array_sort(F.collect_set("genre")).alias("g"))
    pairs = ordered_pairs("g", "genre_a", "genre_b")
    exploded = per_artist.where(F.size("g") >= 2).select("id", F.explode(pairs).alias("p"))
    counted = exploded.groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("nb_artists"))
    return counted.where(F.col("nb_artists") >= min_artists)
