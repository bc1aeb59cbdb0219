"""What is known of each artist: its record year by year, and one page of figures, best tracks and collaborators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.lists import parse_list
from cadenza.operators.graph import collaboration_edges, credit_sets
from cadenza.operators.joins import lookup_join
from cadenza.operators.ranking import top_n_per_group
from cadenza.sources.tables import stored


def yearly_record(tracks: DataFrame, hit_above: int = 70) -> DataFrame:
    """Per artist and release year: the year's tracks, and all earlier ones, in number, hits and popularity.

    ``tracks`` has one row per track.  Credits are summed by artist and year
    first, so looking back runs over one row for each year of an artist.
    """
    credits = credit_sets(tracks).join(tracks.select("id", "release_year", "popularity").where("release_year IS NOT NULL"), "id")
    credits = credits.select(F.explode("artists").alias("artist_id"), "release_year", "popularity")
    years = credits.groupBy("artist_id", "release_year").agg(
        F.count(F.lit(1)).alias("nb_tracks"),
        F.count_if(F.col("popularity") > hit_above).alias("nb_hits"),
        F.sum("popularity").alias("__sum"),
        F.max("popularity").alias("__best"),
    )
    order = Window.partitionBy("artist_id").orderBy("release_year")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return years.select(
        "artist_id",
        "release_year",
        "nb_tracks",
        "nb_hits",
        (F.col("__sum") / F.col("nb_tracks")).alias("avg_popularity"),
        (F.col("release_year") - F.first("release_year").over(order)).alias("years_since_debut"),
        (F.col("release_year") - F.lag("release_year").over(order)).alias("years_since_last"),
        F.coalesce(F.sum("nb_tracks").over(before), F.lit(0)).alias("nb_tracks_before"),
        F.coalesce(F.sum("nb_hits").over(before), F.lit(0)).alias("nb_hits_before"),
        (F.sum("__sum").over(before) / F.sum("nb_tracks").over(before)).alias("avg_popularity_before"),
        F.max("__best").over(before).alias("best_popularity_before"),
    )


def _first_of_each(rows: DataFrame, group: str, order: list, value: str, n: int, name: str) -> DataFrame:
    """``group`` with the ``value`` of its first ``n`` rows as the array ``name``, in order."""
    chosen = top_n_per_group(rows, group, order, n).groupBy(group)
    chosen = chosen.agg(F.array_sort(F.collect_list(F.struct("position", value))).alias("__v"))
    return chosen.select(group, F.transform("__v", lambda v: v[value]).alias(name))


def artist_pages(tracks: DataFrame, artists: DataFrame, n: int = 5) -> DataFrame:
    """One row for each of ``artists`` that ``tracks`` credit: profile, figures, best tracks, closest collaborators.

    Both tables have one row per id.  Lists hold ``n`` at most, and are empty
    rather than NULL.  They are cut to ``n`` before the shuffle of each group,
    so a prolific artist sends no more rows than another.
    """
    ids = artists.select(F.col("id").alias("artist_id"))
    credits = credit_sets(tracks).select("id", F.explode("artists").alias("artist_id")).join(tracks.select("id", "popularity"), "id")
    credits = stored(lookup_join(credits, ids, "artist_id", "left_semi"), "page-credits")
    figures = credits.groupBy("artist_id").agg(F.count(F.lit(1)).alias("nb_tracks"), F.avg("popularity").alias("avg_popularity"))
    best = _first_of_each(credits, "artist_id", [F.col("popularity").desc(), F.col("id").asc()], "id", n, "best_tracks")

    edges = collaboration_edges(tracks, unique_ids=True)
    weights = edges.select(F.col("artist_a").alias("artist_id"), F.col("artist_b").alias("other"), "nb_tracks")
    weights = weights.unionByName(edges.select(F.col("artist_b").alias("artist_id"), F.col("artist_a").alias("other"), "nb_tracks"))
    known = lookup_join(weights, ids.withColumnRenamed("artist_id", "other"), "other", "left_semi")
    near = _first_of_each(known, "artist_id", [F.col("nb_tracks").desc(), F.col("other").asc()], "other", n, "collaborators")

    none = F.array().cast("array<string>")
    genres = F.array_sort(F.array_distinct(parse_list("genres", drop_empty=True)))
    profile = artists.select(F.col("id").alias("artist_id"), "name", "followers", "popularity", F.coalesce(genres, none).alias("genres"))
    pages = profile.join(figures, "artist_id").join(best, "artist_id", "left").join(near, "artist_id", "left")
    return pages.withColumns({c: F.coalesce(c, none) for c in ("best_tracks", "collaborators")})
