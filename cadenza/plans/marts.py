"""Marts, their pages and chart datasets, and other silver summaries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import marts as mart_ops
from cadenza.operators.credits import artist_lookup, split_credits
from cadenza.operators.hierarchy import family_popularity
from cadenza.operators.joins import lookup_join
from cadenza.operators.quality import valid_rows
from cadenza.operators.ranking import paginate, with_positions
from cadenza.operators.typed import cast_tracks
from cadenza.operators.weekly import genre_ranking
from cadenza.plans.quality import list_items_sql
from cadenza.plans.silver import SILVER_CTE, rounded_mean_sql, silver_rows
from cadenza.sources.catalog import write_table
from cadenza.sources.tables import read_table

log = logging.getLogger(__name__)


DM_AUDIO_BY_DECADE_SQL = f"""
WITH {SILVER_CTE}
SELECT decade, {rounded_mean_sql('popularity', 2)} AS avg_popularity,
       {rounded_mean_sql('danceability', 4)} AS avg_danceability,
       {rounded_mean_sql('energy', 4)} AS avg_energy,
       {rounded_mean_sql('duration_ms', 2, 1000)} AS avg_duration_sec,
       {rounded_mean_sql('tempo', 2)} AS avg_tempo,
       count(id) AS nb_tracks
FROM silver WHERE decade >= 1920 GROUP BY decade
"""

DM_TOP_TRACKS_SQL = f"""
WITH {SILVER_CTE}
SELECT id, name, popularity, danceability, energy, tempo, duration_ms, decade, artist_name, artist_followers,
       release_date
FROM silver WHERE popularity > 70
ORDER BY popularity DESC, id ASC NULLS LAST, artist_name ASC NULLS LAST, artist_followers ASC NULLS LAST,
         name ASC NULLS LAST, danceability ASC NULLS LAST, energy ASC NULLS LAST, tempo ASC NULLS LAST,
         duration_ms ASC NULLS LAST, decade ASC NULLS LAST, release_date ASC NULLS LAST
LIMIT 1000
"""

GENRE_MART_SQL = f"""
SELECT genre, {rounded_mean_sql('popularity', 2)} AS avg_popularity,
       {rounded_mean_sql('danceability', 4)} AS avg_danceability,
       {rounded_mean_sql('energy', 4)} AS avg_energy, count(id) AS nb_tracks
FROM genre_rows GROUP BY genre HAVING count(id) >= 50
ORDER BY avg_popularity DESC, genre ASC LIMIT 100
"""

DM_GENRE_POPULARITY_SQL = f"WITH {SILVER_CTE}\n{GENRE_MART_SQL}"

ARTIST_MART_SQL = f"""
SELECT artist_name, artist_followers, artist_popularity,
       {rounded_mean_sql('popularity', 2)} AS avg_track_popularity,
       {rounded_mean_sql('danceability', 4)} AS avg_danceability,
       {rounded_mean_sql('energy', 4)} AS avg_energy, count(id) AS nb_tracks
FROM silver WHERE artist_name IS NOT NULL
GROUP BY artist_name, artist_followers, artist_popularity HAVING count(id) >= 5
ORDER BY artist_popularity DESC NULLS LAST, artist_name ASC, artist_followers ASC NULLS LAST LIMIT 500
"""

DM_TOP_ARTISTS_SQL = f"WITH {SILVER_CTE}\n{ARTIST_MART_SQL}"

DECADE_PROFILE_SQL = f"""
WITH {SILVER_CTE}
SELECT decade, avg(popularity) AS avg_popularity, avg(danceability) AS avg_danceability,
       avg(energy) AS avg_energy, count(id) AS nb_tracks
FROM silver GROUP BY decade
"""

RANK_IN_DECADE_SQL = f"""
WITH {SILVER_CTE}
SELECT id, artist_id, decade, popularity,
       CAST(rank() OVER (PARTITION BY decade ORDER BY popularity DESC) AS INTEGER) AS rank_in_decade
FROM silver
"""

GENRE_POPULARITY_BY_DECADE_SQL = f"""
WITH {SILVER_CTE}
SELECT decade, genre, {rounded_mean_sql('popularity', 2)} AS avg_popularity,
       {rounded_mean_sql('danceability', 4)} AS avg_danceability,
       {rounded_mean_sql('energy', 4)} AS avg_energy, count(*) AS nb_tracks
FROM genre_rows WHERE decade >= 1920 GROUP BY decade, genre HAVING count(*) >= 50
"""

ARTIST_DECADE_SPAN_SQL = f"""
WITH {SILVER_CTE}
SELECT artist_id, min(decade) AS first_decade, max(decade) AS last_decade,
       count(DISTINCT decade) AS nb_decades, count(DISTINCT id) AS nb_tracks
FROM silver WHERE artist_id IN (SELECT id FROM artists) GROUP BY artist_id
"""

PAGE_AUDIO_BY_DECADE_SQL = f"""
WITH {SILVER_CTE}, mart AS ({DM_AUDIO_BY_DECADE_SQL.split('WITH ' + SILVER_CTE)[1]}),
numbered AS (SELECT row_number() OVER (ORDER BY decade) AS position, count(*) OVER () AS total, * FROM mart)
SELECT * FROM numbered WHERE position BETWEEN 1 AND 10
"""

PAGE_TOP_TRACKS_SQL = f"""
WITH {SILVER_CTE}, mart AS ({DM_TOP_TRACKS_SQL.split('WITH ' + SILVER_CTE)[1]}),
numbered AS (
  SELECT row_number() OVER (ORDER BY popularity DESC, id ASC NULLS LAST, artist_name ASC NULLS LAST,
         artist_followers ASC NULLS LAST, name ASC NULLS LAST, danceability ASC NULLS LAST,
         energy ASC NULLS LAST, tempo ASC NULLS LAST, duration_ms ASC NULLS LAST, decade ASC NULLS LAST,
         release_date ASC NULLS LAST) AS position,
         count(*) OVER () AS total, * FROM mart)
SELECT * FROM numbered WHERE position BETWEEN 1 AND 10
"""

PAGE_GENRE_POPULARITY_SQL = f"""
WITH {SILVER_CTE}, mart AS ({GENRE_MART_SQL}),
numbered AS (SELECT row_number() OVER (ORDER BY avg_popularity DESC, genre ASC) AS position,
                    count(*) OVER () AS total, * FROM mart)
SELECT * FROM numbered WHERE position BETWEEN 1 AND 10
"""

PAGE_TOP_ARTISTS_SQL = f"""
WITH {SILVER_CTE}, mart AS ({ARTIST_MART_SQL}),
numbered AS (
  SELECT row_number() OVER (ORDER BY artist_popularity DESC NULLS LAST, artist_name ASC,
                            artist_followers ASC NULLS LAST) AS position,
         count(*) OVER () AS total, * FROM mart)
SELECT * FROM numbered WHERE position BETWEEN 1 AND 10
"""

FEATURE_TREND_SQL = f"""
WITH {SILVER_CTE}, mart AS ({DM_AUDIO_BY_DECADE_SQL.split('WITH ' + SILVER_CTE)[1]})
SELECT decade, 'avg_popularity' AS variable, avg_popularity / 100 AS value FROM mart
UNION ALL SELECT decade, 'avg_danceability', avg_danceability FROM mart
UNION ALL SELECT decade, 'avg_energy', avg_energy FROM mart
"""

GENRE_LEADERS_SQL = f"""
WITH {SILVER_CTE}, mart AS ({GENRE_MART_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_popularity DESC, genre ASC) AS INTEGER) AS position,
       genre, avg_popularity, avg_danceability
FROM mart QUALIFY position <= 20
"""

TRACK_FEATURE_POINTS_SQL = f"""
WITH {SILVER_CTE}, mart AS ({DM_TOP_TRACKS_SQL.split('WITH ' + SILVER_CTE)[1]})
SELECT CAST(row_number() OVER (ORDER BY popularity DESC, id ASC NULLS LAST, artist_name ASC NULLS LAST,
         artist_followers ASC NULLS LAST, name ASC NULLS LAST, danceability ASC NULLS LAST,
         energy ASC NULLS LAST, tempo ASC NULLS LAST, duration_ms ASC NULLS LAST, decade ASC NULLS LAST,
         release_date ASC NULLS LAST) AS INTEGER) AS position,
       danceability, energy, popularity, decade, name, artist_name
FROM mart QUALIFY position <= 100
"""

ARTIST_LEADERS_SQL = f"""
WITH {SILVER_CTE}, mart AS ({ARTIST_MART_SQL})
SELECT CAST(row_number() OVER (ORDER BY artist_popularity DESC NULLS LAST, artist_name ASC,
                               artist_followers ASC NULLS LAST) AS INTEGER) AS position,
       artist_name, artist_popularity, artist_followers, nb_tracks, avg_track_popularity
FROM mart QUALIFY position <= 20
"""


def dm_audio_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded audio features, duration and popularity per decade from 1920."""
    return mart_ops.audio_by_decade(silver_rows(spark, tables_dir))


def dm_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 most popular credit rows above popularity 70."""
    return mart_ops.top_tracks(silver_rows(spark, tables_dir))


def dm_genre_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most popular genres with at least 50 credit rows."""
    return mart_ops.genre_popularity(silver_rows(spark, tables_dir))


def dm_top_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 500 most popular artist groups with at least 5 credit rows."""
    return mart_ops.top_artists(silver_rows(spark, tables_dir))


def decade_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unrounded per-decade means and credit rows over all silver rows; logged by decade."""
    profile = mart_ops.decade_profile(silver_rows(spark, tables_dir))
    for row in profile.orderBy("decade").collect():
        log.info("decade profile: %s", row.asDict())
    return profile


def genre_popularity_by_decade(spark: SparkSession, tables_dir: str, min_rows: int = 50) -> DataFrame:
    """Rounded means per decade and genre with enough credit rows."""
    return mart_ops.genre_popularity_by_decade(silver_rows(spark, tables_dir), min_rows=min_rows)


def artist_decade_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decades spanned and distinct tracks of every credited artist present in the artist table."""
    tracks = read_table(spark, tables_dir, "tracks")
    artists = read_table(spark, tables_dir, "artists")
    credits = split_credits(cast_tracks(valid_rows(tracks))).select("artist_id", "id", "decade")
    known = artist_lookup(artists).select("artist_id").distinct()
    matched = lookup_join(credits, known, "artist_id", "left_semi")
    return matched.groupBy("artist_id").agg(
        F.min("decade").alias("first_decade"),
        F.max("decade").alias("last_decade"),
        F.countDistinct("decade").alias("nb_decades"),
        F.countDistinct("id").alias("nb_tracks"),
    )


def _page(mart: DataFrame, order: list, page: int, size: int) -> DataFrame:
    return paginate(mart, order, page, size)


def page_audio_by_decade(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """A page of the audio-by-decade mart in decade order."""
    return _page(dm_audio_by_decade(spark, tables_dir), [F.col("decade").asc()], page, size)


def page_top_tracks(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """A page of the top-tracks mart in its selection order."""
    return _page(dm_top_tracks(spark, tables_dir), mart_ops.top_track_order(), page, size)


def page_genre_popularity(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """A page of the genre mart by mean popularity."""
    return _page(dm_genre_popularity(spark, tables_dir), mart_ops.genre_order(), page, size)


def page_top_artists(spark: SparkSession, tables_dir: str, page: int = 1, size: int = 10) -> DataFrame:
    """A page of the top-artists mart by artist popularity, NULL last."""
    return _page(dm_top_artists(spark, tables_dir), mart_ops.artist_order(), page, size)


def feature_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade, popularity / 100, danceability and energy from the audio mart in long form."""
    mart = dm_audio_by_decade(spark, tables_dir).withColumn("avg_popularity", F.col("avg_popularity") / 100)
    return mart.unpivot(
        "decade", ["avg_popularity", "avg_danceability", "avg_energy"], "variable", "value"
    )


def genre_leaders(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` genres of the genre mart."""
    ranked = with_positions(dm_genre_popularity(spark, tables_dir), mart_ops.genre_order(), limit=n)
    return ranked.select("position", "genre", "avg_popularity", "avg_danceability")


def track_feature_points(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """Feature points of the first ``n`` rows of the top-tracks mart."""
    ranked = with_positions(dm_top_tracks(spark, tables_dir), mart_ops.top_track_order(), limit=n)
    return ranked.select("position", "danceability", "energy", "popularity", "decade", "name", "artist_name")


def artist_leaders(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` artists of the top-artists mart."""
    ranked = with_positions(dm_top_artists(spark, tables_dir), mart_ops.artist_order(), limit=n)
    return ranked.select(
        "position", "artist_name", "artist_popularity", "artist_followers", "nb_tracks", "avg_track_popularity"
    )


MART_BUILDERS = {
    "dm_audio_by_decade": mart_ops.audio_by_decade,
    "dm_top_tracks": mart_ops.top_tracks,
    "dm_genre_popularity": mart_ops.genre_popularity,
    "dm_top_artists": mart_ops.top_artists,
}


# What the marts read of silver.
MART_INPUTS = (
    "artist_followers", "artist_genres", "artist_name", "artist_popularity", "danceability", "decade", "duration_ms",
    "energy", "id", "name", "popularity", "release_date", "tempo",
)


def publish(silver: DataFrame, database: str, folder: str | None = None) -> DataFrame:
    """Compute the four marts from one cached silver and replace them as tables of ``database``.

    Silver is projected to the mart columns before caching so the cache
    holds only what the marts read; it is released after the writes.
    """
    spark = silver.sparkSession
    cached = silver.select(*MART_INPUTS).persist()
    log.info("silver rows: %d", cached.count())
    counts = []
    try:
        for name, build in MART_BUILDERS.items():
            counts.append((name, write_table(build(cached), database, name, folder).count()))
    finally:
        cached.unpersist()
    return spark.createDataFrame(counts, "mart string, nb_rows bigint")


def publish_marts(
    spark: SparkSession, tables_dir: str, database: str = "cadenza_marts", folder: str | None = None
) -> DataFrame:
    """Publish the four marts as catalog tables and report their row counts."""
    return publish(silver_rows(spark, tables_dir), database, folder)


GENRE_SHARE_BY_DECADE_SQL = f"""
WITH {SILVER_CTE}
SELECT decade, genre, count(*) AS nb_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share
FROM genre_rows WHERE decade >= 1920 GROUP BY decade, genre
"""


def genre_share_by_decade(spark: SparkSession, tables_dir: str, min_decade: int = 1920) -> DataFrame:
    """Per decade, each genre's share of the genre-weighted credit rows, to follow genres rising and falling.

    The per-decade totals come from the per-(decade, genre) counts, so no raw
    row is gathered by decade; the totals have one row per decade (a
    four-character year bounds them to under a thousand) and are broadcast.
    """
    from cadenza.operators.credits import explode_genres

    rows = explode_genres(silver_rows(spark, tables_dir).where(F.col("decade") >= min_decade))
    counts = rows.groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("nb_rows"))
    totals = counts.groupBy("decade").agg(F.sum("nb_rows").alias("__total"))
    return counts.join(F.broadcast(totals), "decade").select(
        "decade", "genre", "nb_rows", (F.col("nb_rows") / F.col("__total")).alias("share")
    )


FOLLOWERS_VS_POPULARITY_SQL = f"""
WITH {SILVER_CTE}
SELECT decade, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(artist_followers) > 0 AND var_pop(popularity) > 0
            THEN corr(artist_followers, popularity) END AS correlation,
       CASE WHEN count(*) >= 2 AND var_pop(log10(1 + artist_followers)) > 0 AND var_pop(popularity) > 0
            THEN corr(log10(1 + artist_followers), popularity) END AS log_correlation
FROM silver WHERE decade >= 1920 AND artist_followers IS NOT NULL
GROUP BY decade
"""


def followers_vs_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade, how artist followers move with the popularity of the credit rows crediting them.

    Followers are heavy-tailed, so the correlation is also given on
    log10(1 + followers).  Credit rows weigh as in the marts.
    """
    rows = silver_rows(spark, tables_dir).where(
        (F.col("decade") >= 1920) & F.col("artist_followers").isNotNull()
    ).select("decade", "popularity", "artist_followers", F.log10(F.col("artist_followers") + 1).alias("log_followers"))
    stats = rows.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n"),
        F.corr("artist_followers", "popularity").alias("__r"),
        F.corr("log_followers", "popularity").alias("__lr"),
        F.var_pop("artist_followers").alias("__vf"),
        F.var_pop("log_followers").alias("__vl"),
        F.var_pop("popularity").alias("__vp"),
    )
    ok = (F.col("n") >= 2) & (F.col("__vp") > 0)
    return stats.select(
        "decade",
        "n",
        F.when(ok & (F.col("__vf") > 0), F.col("__r")).alias("correlation"),
        F.when(ok & (F.col("__vl") > 0), F.col("__lr")).alias("log_correlation"),
    )


GENRE_FAMILY_POPULARITY_SQL = f"""
WITH RECURSIVE {SILVER_CTE},
plain AS (
  SELECT DISTINCT nullif(lower(trim(translate(genre, '''"', ''))), '') AS name, nullif(lower(trim(translate(parent, '''"', ''))), '') AS parent
  FROM genre_taxonomy),
numbered AS (SELECT *, row_number() OVER () AS n FROM silver WHERE artist_genres IS NOT NULL AND artist_genres <> '[]'),
tokens AS (
  SELECT DISTINCT n, lower(trim(translate(g, '''"', ''))) AS name
  FROM (SELECT n, unnest({list_items_sql('artist_genres')}) AS g FROM numbered) WHERE trim(translate(g, '''"', '')) <> ''),
families AS (
  SELECT DISTINCT name, name AS family FROM tokens
  UNION
  SELECT f.name, p.parent FROM families f JOIN plain p ON p.name = f.family WHERE p.parent IS NOT NULL),
members AS (SELECT DISTINCT n, family FROM tokens JOIN families USING (name))
SELECT m.family, (SELECT count(*) FROM families f WHERE f.family = m.family) AS nb_genres, count(*) AS nb_rows,
       {rounded_mean_sql('popularity', 2)} AS avg_popularity, {rounded_mean_sql('danceability', 4)} AS avg_danceability,
       {rounded_mean_sql('energy', 4)} AS avg_energy
FROM members m JOIN numbered USING (n) GROUP BY m.family
"""


def genre_family_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres rolled up to everything they are filed under: how popular each family is, and how it sounds."""
    return family_popularity(silver_rows(spark, tables_dir), read_table(spark, tables_dir, "genre_taxonomy"))


def genre_ranking_by_week(spark: SparkSession, tables_dir: str, min_tracks: int = 50) -> DataFrame:
    """Genres by popularity for every delivery week, on the catalogue as it stood then."""
    return genre_ranking(read_table(spark, tables_dir, "tracks"), read_table(spark, tables_dir, "artists"), min_tracks)
