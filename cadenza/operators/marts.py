"""The four summary marts and the per-decade profiles built from silver.

Silver holds one row per track credit, so every mart counts credits, not
distinct tracks: a track with three artists weighs three times.  Means are
exact and rounded half-up (:mod:`cadenza.functions.means`); every sum and
count aggregates map-side before the shuffle, so hot decades, genres and
artists cost no more than cold ones.  Top-k cuts carry tie-breakers so the
same rows are chosen on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.means import mean_columns
from cadenza.operators.credits import explode_genres
from cadenza.operators.ranking import asc, desc, top_k

AUDIO_MEANS = {
    "avg_popularity": ("popularity", 2, 1),
    "avg_danceability": ("danceability", 4, 1),
    "avg_energy": ("energy", 4, 1),
    "avg_duration_sec": ("duration_ms", 2, 1000),
    "avg_tempo": ("tempo", 2, 1),
}
GENRE_MEANS = {
    "avg_popularity": ("popularity", 2, 1),
    "avg_danceability": ("danceability", 4, 1),
    "avg_energy": ("energy", 4, 1),
}
ARTIST_MEANS = {
    "avg_track_popularity": ("popularity", 2, 1),
    "avg_danceability": ("danceability", 4, 1),
    "avg_energy": ("energy", 4, 1),
}
TOP_TRACK_COLUMNS = (
    "id", "name", "popularity", "danceability", "energy", "tempo", "duration_ms",
    "decade", "artist_name", "artist_followers", "release_date",
)


def group_means(df: DataFrame, keys: list[str], spec: dict, count_col: str = "id") -> DataFrame:
    """Rounded means per group with ``nb_tracks`` = non-NULL ``count_col`` rows; NULL keys form groups."""
    parts, finals = mean_columns(spec)
    agg = df.groupBy(*keys).agg(*parts, F.count(count_col).alias("nb_tracks"))
    return agg.select(*keys, *finals, "nb_tracks")


def audio_by_decade(silver: DataFrame, min_decade: int = 1920) -> DataFrame:
    """Rounded mean popularity, features, duration (seconds) and tempo per decade from ``min_decade``."""
    rows = silver.where(F.col("decade") >= min_decade)
    return group_means(rows, ["decade"], AUDIO_MEANS).orderBy("decade")


def top_track_order() -> list:
    """Popularity descending, then id, artist_name, artist_followers and the other columns ascending."""
    rest = [c for c in TOP_TRACK_COLUMNS if c not in ("popularity", "id", "artist_name", "artist_followers")]
    return [desc("popularity"), asc("id"), asc("artist_name"), asc("artist_followers"), *[asc(c) for c in rest]]


def top_tracks(silver: DataFrame, popularity_above: int = 70, k: int = 1000) -> DataFrame:
    """The ``k`` most popular credit rows above ``popularity_above`` (strict)."""
    rows = silver.where(F.col("popularity") > popularity_above).select(*TOP_TRACK_COLUMNS)
    return top_k(rows, top_track_order(), k)


def genre_order() -> list:
    return [desc("avg_popularity"), asc("genre")]


def genre_popularity(silver: DataFrame, min_rows: int = 50, k: int = 100) -> DataFrame:
    """The ``k`` genres with the highest rounded mean popularity among those with ``min_rows`` rows."""
    means = group_means(explode_genres(silver), ["genre"], GENRE_MEANS)
    return top_k(means.where(F.col("nb_tracks") >= min_rows), genre_order(), k)


def artist_order() -> list:
    return [desc("artist_popularity"), asc("artist_name"), asc("artist_followers")]


def top_artists(silver: DataFrame, min_rows: int = 5, k: int = 500) -> DataFrame:
    """The ``k`` most popular artists grouped by (name, followers, popularity) with ``min_rows`` rows."""
    named = silver.where(F.col("artist_name").isNotNull())
    means = group_means(named, ["artist_name", "artist_followers", "artist_popularity"], ARTIST_MEANS)
    return top_k(means.where(F.col("nb_tracks") >= min_rows), artist_order(), k)


def decade_profile(silver: DataFrame) -> DataFrame:
    """Unrounded mean popularity, danceability, energy and credit rows per decade (NULL included)."""
    return silver.groupBy("decade").agg(
        F.avg("popularity").alias("avg_popularity"),
        F.avg("danceability").alias("avg_danceability"),
        F.avg("energy").alias("avg_energy"),
        F.count("id").alias("nb_tracks"),
    )


def genre_popularity_by_decade(silver: DataFrame, min_rows: int = 50, min_decade: int = 1920) -> DataFrame:
    """Rounded means per (decade, genre) with at least ``min_rows`` rows; no top-k cut."""
    rows = explode_genres(silver.where(F.col("decade") >= min_decade))
    means = group_means(rows, ["decade", "genre"], GENRE_MEANS, count_col="genre")
    return means.where(F.col("nb_tracks") >= min_rows)
