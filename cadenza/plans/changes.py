"""Artist change-feed plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import changes as change_ops
from cadenza.operators.credits import split_credits
from cadenza.operators.quality import valid_rows
from cadenza.plans.quality import VALID_TRACKS_CTE, list_items_sql
from cadenza.sources.tables import read_table, scratch_path

# Ordered events per artist: starting rows first, then distinct changes by (changed_at, change_id).
ARTIST_EVENTS_CTE = """
ch AS (SELECT DISTINCT * FROM artist_changes),
start AS (
  SELECT id, name, followers, popularity, genres FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY followers DESC NULLS LAST, popularity DESC NULLS LAST,
                                 name DESC NULLS LAST, genres DESC NULLS LAST) AS rn FROM artists)
  WHERE rn = 1),
ev AS (
  SELECT id AS artist_id, 'S' AS op, 0 AS phase, NULL::TIMESTAMPTZ AS changed_at, NULL::BIGINT AS change_id,
         name, CAST(followers AS DOUBLE) AS followers, CAST(popularity AS INTEGER) AS popularity, genres
  FROM start
  UNION ALL
  SELECT artist_id, op, 1, changed_at, change_id, name, CAST(followers AS DOUBLE), CAST(popularity AS INTEGER),
         genres FROM ch),
seq AS (SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY phase, changed_at, change_id) AS k FROM ev),
last_delete AS (SELECT artist_id, coalesce(max(k) FILTER (WHERE op = 'D'), 0) AS kd FROM seq GROUP BY artist_id)"""

APPLY_ARTIST_CHANGES_SQL = f"""
WITH {ARTIST_EVENTS_CTE.strip()}
SELECT s.artist_id AS id,
       arg_max(name, k) FILTER (WHERE name IS NOT NULL) AS name,
       arg_max(followers, k) FILTER (WHERE followers IS NOT NULL) AS followers,
       arg_max(popularity, k) FILTER (WHERE popularity IS NOT NULL) AS popularity,
       arg_max(genres, k) FILTER (WHERE genres IS NOT NULL) AS genres
FROM seq s JOIN last_delete d ON s.artist_id = d.artist_id AND s.k > d.kd
GROUP BY s.artist_id
"""

ARTIST_FOLLOWER_GROWTH_SQL = """
WITH ch AS (SELECT DISTINCT * FROM artist_changes WHERE followers IS NOT NULL)
SELECT artist_id, arg_min(followers, (changed_at, change_id)) AS first_followers,
       arg_max(followers, (changed_at, change_id)) AS last_followers,
       arg_max(followers, (changed_at, change_id)) - arg_min(followers, (changed_at, change_id)) AS growth,
       count(*) AS nb_updates, min(changed_at) AS first_at, max(changed_at) AS last_at
FROM ch GROUP BY artist_id HAVING count(*) >= 2
"""

# Every credit with the last change of its artist up to the export; a delete leaves the artist unknown.
CREDITS_AS_OF_EXPORT_SQL = f"""
WITH {VALID_TRACKS_CTE.strip()}, {ARTIST_EVENTS_CTE.strip()},
lists AS (SELECT row_number() OVER () AS n, id, exported_at, {list_items_sql('id_artists')} AS items FROM valid WHERE id_artists IS NOT NULL),
credits AS (
  SELECT n, id, exported_at, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS artist_id FROM lists),
seen AS (
  SELECT c.n, c.id, c.position, c.artist_id, c.exported_at, max(s.k) AS last,
         coalesce(max(s.k) FILTER (WHERE s.op = 'D'), 0) AS deleted
  FROM credits c LEFT JOIN seq s ON s.artist_id = c.artist_id AND (s.phase = 0 OR s.changed_at <= c.exported_at)
       AND c.exported_at IS NOT NULL
  GROUP BY ALL)
SELECT v.id, v.position, v.artist_id, v.exported_at, coalesce(v.last > v.deleted, FALSE) AS known,
       max(s.change_id) FILTER (WHERE s.k = v.last) AS change_id,
       arg_max(s.name, s.k) FILTER (WHERE s.name IS NOT NULL) AS artist_name,
       arg_max(s.followers, s.k) FILTER (WHERE s.followers IS NOT NULL) AS artist_followers,
       arg_max(s.popularity, s.k) FILTER (WHERE s.popularity IS NOT NULL) AS artist_popularity,
       arg_max(s.genres, s.k) FILTER (WHERE s.genres IS NOT NULL) AS artist_genres
FROM seen v LEFT JOIN seq s ON s.artist_id = v.artist_id AND s.k > v.deleted AND s.k <= v.last
GROUP BY v.n, v.id, v.position, v.artist_id, v.exported_at, v.last, v.deleted
"""


def apply_artist_changes(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge the change feed into the artist table stored in ``root``, which starts as the delivered one."""
    changes = read_table(spark, tables_dir, "artist_changes")
    return change_ops.merge_into_table(changes, root or scratch_path(spark, "artists"), read_table(spark, tables_dir, "artists"))


def artist_history_scd2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity-interval history of every artist."""
    artists = read_table(spark, tables_dir, "artists")
    changes = read_table(spark, tables_dir, "artist_changes")
    return change_ops.history(artists, changes)


def artist_follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follower change between the first and last supplied figures per artist."""
    return change_ops.follower_growth(read_table(spark, tables_dir, "artist_changes"))


def credits_as_of_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit with its artist's attributes as they stood when the track row was exported, so without hindsight."""
    valid = valid_rows(read_table(spark, tables_dir, "tracks"))
    credits = split_credits(valid.select("id", "id_artists", "exported_at"), with_position=True)
    credits = credits.select("id", F.col("position").cast("int").alias("position"), "artist_id", "exported_at")
    return change_ops.as_of(credits, artist_history_scd2(spark, tables_dir)).select(
        "id",
        "position",
        "artist_id",
        "exported_at",
        F.col("version").isNotNull().alias("known"),
        "version.change_id",
        *(F.col(f"version.{f}").alias(f"artist_{f}") for f in change_ops.FIELDS),
    )
