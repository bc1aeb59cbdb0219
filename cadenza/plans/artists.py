"""Jobs about artists: their record over the years, and the table behind artist pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators import artists as artist_ops
from cadenza.plans.changes import apply_artist_changes
from cadenza.plans.quality import list_items_sql
from cadenza.plans.versions import CURRENT_VALID_CTE, current_valid
from cadenza.sources.catalog import write_table
from cadenza.sources.tables import read_table, stored

ARTIST_TRACK_RECORD_SQL = f"""
WITH {CURRENT_VALID_CTE.strip()},
typed AS (SELECT c.id, c.popularity, l.id_artists, TRY_CAST(substring(l.release_date, 1, 4) AS INTEGER) AS release_year FROM current c JOIN latest l USING (id)),
credits AS (
  SELECT DISTINCT id, popularity, release_year, unnest({list_items_sql('id_artists')}) AS artist_id
  FROM typed WHERE id_artists IS NOT NULL AND release_year IS NOT NULL),
own AS (SELECT * FROM credits WHERE artist_id <> ''),
years AS (SELECT DISTINCT artist_id, release_year FROM own)
SELECT y.artist_id, y.release_year, count(*) FILTER (WHERE o.release_year = y.release_year) AS nb_tracks,
       count(*) FILTER (WHERE o.release_year = y.release_year AND popularity > 70) AS nb_hits,
       avg(popularity) FILTER (WHERE o.release_year = y.release_year) AS avg_popularity,
       y.release_year - min(o.release_year) AS years_since_debut,
       y.release_year - max(o.release_year) FILTER (WHERE o.release_year < y.release_year) AS years_since_last,
       count(*) FILTER (WHERE o.release_year < y.release_year) AS nb_tracks_before,
       count(*) FILTER (WHERE o.release_year < y.release_year AND popularity > 70) AS nb_hits_before,
       avg(popularity) FILTER (WHERE o.release_year < y.release_year) AS avg_popularity_before,
       max(popularity) FILTER (WHERE o.release_year < y.release_year) AS best_popularity_before
FROM years y JOIN own o ON o.artist_id = y.artist_id AND o.release_year <= y.release_year
GROUP BY y.artist_id, y.release_year
"""


def artist_track_record(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist and release year, the year's tracks beside all earlier ones, to see whether success foretells hits."""
    columns = ("id", "popularity", "id_artists", "release_year")
    return artist_ops.yearly_record(current_valid(read_table(spark, tables_dir, "tracks"), columns))


def artist_pages(spark: SparkSession, tables_dir: str, database: str = "cadenza_pages", folder: str | None = None) -> DataFrame:
    """The table ``artist_pages``, replaced whole: one record for each credited artist, with its latest profile."""
    tracks = stored(current_valid(read_table(spark, tables_dir, "tracks"), ("id", "popularity", "id_artists")), "current-tracks")
    pages = artist_ops.artist_pages(tracks, apply_artist_changes(spark, tables_dir))
    return write_table(pages, database, "artist_pages", folder)
