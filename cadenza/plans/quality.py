"""Validation, typing, credit splitting and input profiling plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import delivery_date
from cadenza.operators import credits as credit_ops
from cadenza.operators import quality as quality_ops
from cadenza.operators.drift import measure_drift
from cadenza.operators.typed import TYPED_COLUMNS, cast_tracks
from cadenza.sources.tables import CATALOGUE_TABLES, read_table, scratch_path


def lenient_int_sql(expr: str, sql_type: str = "INTEGER") -> str:
    """DuckDB form of the lenient integer reading, for checking queries against DuckDB."""
    t = f"trim({expr})"
    head = f"regexp_extract({t}, '^[+-]?[0-9]*')"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]*(\\.[0-9]*)?') AND NOT regexp_full_match({t}, '[+-]?') "
        f"THEN TRY_CAST(CASE WHEN regexp_full_match({head}, '[+-]?') THEN '0' ELSE {head} END AS {sql_type}) END)"
    )


def lenient_double_sql(expr: str) -> str:
    """DuckDB form of the lenient double reading."""
    t = f"trim({expr})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def list_items_sql(expr: str) -> str:
    """DuckDB form of list-text splitting."""
    return f"string_split(regexp_replace({expr}, '[\\[\\]'']', '', 'g'), ', ')"


# Valid track rows, typed, as a DuckDB common table expression.
VALID_TRACKS_CTE = f"""
valid AS (
  SELECT * FROM tracks
  WHERE id IS NOT NULL AND name IS NOT NULL
    AND {lenient_int_sql('popularity')} BETWEEN 0 AND 100
    AND {lenient_int_sql('duration_ms', 'BIGINT')} > 0
    AND length(release_date) >= 4
),
typed AS (
  SELECT * REPLACE (
      {lenient_int_sql('popularity')} AS popularity,
      {lenient_int_sql('duration_ms', 'BIGINT')} AS duration_ms,
      {lenient_double_sql('danceability')} AS danceability,
      CAST(energy AS DOUBLE) AS energy,
      CAST(tempo AS DOUBLE) AS tempo),
    {lenient_int_sql('substring(release_date, 1, 4)')} AS release_year,
    {lenient_int_sql('substring(release_date, 1, 4)')} - {lenient_int_sql('substring(release_date, 1, 4)')} % 10
      AS decade
  FROM valid
)"""

VALIDATION_AUDIT_SQL = f"""
WITH {VALID_TRACKS_CTE.strip()}
SELECT (SELECT count(*) FROM tracks) AS rows_in,
       (SELECT count(*) FROM valid) AS rows_kept,
       (SELECT count(*) FROM tracks) - (SELECT count(*) FROM valid) AS rows_removed
"""

TRACK_QUARANTINE_SQL = f"""
SELECT id, name, popularity, duration_ms, release_date, year, month, day,
  CASE WHEN id IS NULL THEN 'missing_id'
       WHEN name IS NULL THEN 'missing_name'
       WHEN coalesce({lenient_int_sql('popularity')} NOT BETWEEN 0 AND 100, true) THEN 'bad_popularity'
       WHEN coalesce({lenient_int_sql('duration_ms', 'BIGINT')} <= 0, true) THEN 'bad_duration'
       WHEN coalesce(length(release_date) < 4, true) THEN 'bad_release_date' END AS reason
FROM tracks
WHERE reason IS NOT NULL
"""

CAST_TRACKS_TYPED_SQL = f"""
WITH {VALID_TRACKS_CTE.strip()}
SELECT id, name, popularity, duration_ms, danceability, energy, tempo, release_date, release_year, decade,
       year, month, day
FROM typed
"""

TRACK_CREDITS_SQL = f"""
WITH {VALID_TRACKS_CTE.strip()},
lists AS (SELECT id, {list_items_sql('id_artists')} AS items FROM valid WHERE id_artists IS NOT NULL)
SELECT id, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS artist_id FROM lists
"""

ARTIST_GENRE_TOKENS_SQL = f"""
WITH lists AS (
  SELECT id, list_filter({list_items_sql('genres')}, lambda g: g <> '') AS items
  FROM artists WHERE genres IS NOT NULL AND genres <> '[]'
)
SELECT id, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS genre FROM lists
"""

CREDITS_CTE = f"""
credits AS (
  SELECT id, unnest({list_items_sql('id_artists')}) AS artist_id FROM valid WHERE id_artists IS NOT NULL
)"""

ATTACH_ARTISTS_SQL = f"""
WITH {VALID_TRACKS_CTE.strip()},
lists AS (SELECT id, {list_items_sql('id_artists')} AS items FROM valid WHERE id_artists IS NOT NULL),
credits AS (
  SELECT id, CAST(generate_subscripts(items, 1) AS INTEGER) AS position, unnest(items) AS artist_id FROM lists
)
SELECT c.id, c.position, c.artist_id, a.name AS artist_name, CAST(a.followers AS DOUBLE) AS artist_followers,
       CAST(a.popularity AS INTEGER) AS artist_popularity, a.genres AS artist_genres
FROM credits c LEFT JOIN artists a ON a.id = c.artist_id
"""

UNMATCHED_CREDITS_SQL = f"""
WITH {VALID_TRACKS_CTE.strip()},
{CREDITS_CTE.strip()}
SELECT artist_id, count(*) AS nb_credits, count(DISTINCT id) AS nb_tracks
FROM credits WHERE artist_id NOT IN (SELECT id FROM artists)
GROUP BY artist_id
"""

ROW_COUNTS_SQL = """
SELECT 'tracks' AS table_name, count(*) AS nb_rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM tracks)) AS nb_distinct_rows FROM tracks
UNION ALL SELECT 'artists', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM artists)) FROM artists
UNION ALL SELECT 'artist_changes', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM artist_changes)) FROM artist_changes
UNION ALL SELECT 'breweries', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM breweries)) FROM breweries
UNION ALL SELECT 'track_files', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM track_files)) FROM track_files
"""

RAW_PARTITION_COUNTS_SQL = """
WITH per_row AS (SELECT year, month, day, count(*) AS n FROM tracks GROUP BY ALL)
SELECT year, month, day,
       (SELECT count(*) FROM tracks t WHERE t.year = p.year AND t.month = p.month AND t.day = p.day) AS nb_rows,
       (SELECT count(DISTINCT id) FROM tracks t WHERE t.year = p.year AND t.month = p.month AND t.day = p.day) AS nb_ids,
       (SELECT count(*) FROM tracks t WHERE t.year = p.year AND t.month = p.month AND t.day = p.day AND id IS NULL)
         AS nb_null_id,
       (SELECT count(*) FROM tracks t WHERE t.year = p.year AND t.month = p.month AND t.day = p.day)
       - (SELECT count(*) FROM (SELECT DISTINCT * FROM tracks t WHERE t.year = p.year AND t.month = p.month
                                 AND t.day = p.day)) AS nb_repeats
FROM (SELECT DISTINCT year, month, day FROM tracks) p
"""

RELEASE_DATE_FORMATS_SQL = f"""
SELECT CASE WHEN release_date IS NULL THEN 'null'
            WHEN regexp_full_match(release_date, '[0-9]{{4}}') THEN 'year'
            WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}') THEN 'year_month'
            WHEN regexp_full_match(release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'full'
            ELSE 'other' END AS shape,
       count(*) AS nb_rows,
       count(*) FILTER (WHERE length(release_date) >= 4) AS nb_passing,
       count(*) FILTER (WHERE {lenient_int_sql('substring(release_date, 1, 4)')} IS NULL) AS nb_null_year
FROM tracks GROUP BY 1
"""

DUPLICATE_ARTIST_IDS_SQL = """
SELECT id, count(*) AS nb_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM artists b WHERE b.id = a.id)) AS nb_distinct,
       min(followers) AS min_followers, max(followers) AS max_followers,
       min(popularity) AS min_popularity, max(popularity) AS max_popularity
FROM artists a GROUP BY id HAVING count(*) >= 2
"""


def _tables(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, n) for n in names]


def validation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track rows before and after validation, and the rows removed."""
    (tracks,) = _tables(spark, tables_dir, "tracks")
    return quality_ops.validation_audit(tracks)


def track_quarantine(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Invalid track rows with the first rule they fail, as stored in ``<raw_root>/quarantine/tracks``."""
    (tracks,) = _tables(spark, tables_dir, "tracks")
    invalid = quality_ops.quarantine(tracks)
    path = f"{raw_root or scratch_path(spark, 'raw')}/quarantine/tracks"
    invalid.write.mode("overwrite").parquet(path)
    return spark.read.schema(invalid.schema).parquet(path)


def cast_tracks_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid track rows typed, with release year and decade."""
    (tracks,) = _tables(spark, tables_dir, "tracks")
    return cast_tracks(quality_ops.valid_rows(tracks)).select(*TYPED_COLUMNS)


def track_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per credited artist id of each valid track row."""
    (tracks,) = _tables(spark, tables_dir, "tracks")
    return credit_ops.track_credits(quality_ops.valid_rows(tracks))


def attach_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit with its artist attributes; unknown artists keep NULL fields."""
    tracks, artists = _tables(spark, tables_dir, "tracks", "artists")
    credits = credit_ops.track_credits(quality_ops.valid_rows(tracks))
    return credit_ops.attach_artists(credits, artists).select(
        "id", "position", "artist_id", *credit_ops.ARTIST_FIELDS
    )


def unmatched_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited ids with no artist row, with credit and distinct-track counts."""
    tracks, artists = _tables(spark, tables_dir, "tracks", "artists")
    credits = credit_ops.track_credits(quality_ops.valid_rows(tracks))
    return credit_ops.unmatched_credits(credits, artists)


def artist_genre_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per genre token of each artist row."""
    (artists,) = _tables(spark, tables_dir, "artists")
    return credit_ops.genre_tokens(artists)


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct whole rows of each input table.

    Distinct rows are counted by grouping on every column (map-side
    combined), then summing the group sizes: one aggregation per table.
    """
    parts = []
    for name in CATALOGUE_TABLES:
        df = read_table(spark, tables_dir, name)
        grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        parts.append(
            grouped.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("nb_rows"),
                F.count(F.lit(1)).alias("nb_distinct_rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct ids, NULL ids and exact repeats per delivery partition."""
    (tracks,) = _tables(spark, tables_dir, "tracks")
    grouped = tracks.groupBy(*tracks.columns).agg(F.count(F.lit(1)).alias("__n"))
    return grouped.groupBy("year", "month", "day").agg(
        F.sum("__n").cast("bigint").alias("nb_rows"),
        F.countDistinct("id").alias("nb_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("__n"))), F.lit(0)).cast("bigint").alias("nb_null_id"),
        (F.sum("__n") - F.count(F.lit(1))).cast("bigint").alias("nb_repeats"),
    )


def release_date_formats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw release dates by shape, with rows passing the length rule and unreadable years."""
    from cadenza.functions.dates import release_year

    (tracks,) = _tables(spark, tables_dir, "tracks")
    d = F.col("release_date")
    shape = (
        F.when(d.isNull(), "null")
        .when(d.rlike(r"^[0-9]{4}\z"), "year")
        .when(d.rlike(r"^[0-9]{4}-[0-9]{2}\z"), "year_month")
        .when(d.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), "full")
        .otherwise("other")
    )
    return tracks.groupBy(shape.alias("shape")).agg(
        F.count(F.lit(1)).alias("nb_rows"),
        F.count_if(F.length(d) >= 4).alias("nb_passing"),
        F.count_if(release_year(d).isNull()).alias("nb_null_year"),
    )


def duplicate_artist_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artist ids with several rows, with distinct copies and follower/popularity ranges."""
    (artists,) = _tables(spark, tables_dir, "artists")
    grouped = artists.groupBy(*artists.columns).agg(F.count(F.lit(1)).alias("__n"))
    return (
        grouped.groupBy("id")
        .agg(
            F.sum("__n").cast("bigint").alias("nb_rows"),
            F.count(F.lit(1)).alias("nb_distinct"),
            F.min("followers").alias("min_followers"),
            F.max("followers").alias("max_followers"),
            F.min("popularity").alias("min_popularity"),
            F.max("popularity").alias("max_popularity"),
        )
        .where(F.col("nb_rows") >= 2)
    )


def delivery_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date and measure, how far the values depart from all earlier deliveries, to notice a faulty source."""
    typed = cast_tracks(quality_ops.valid_rows(read_table(spark, tables_dir, "tracks"))).withColumn("delivery_date", delivery_date())
    return measure_drift(typed, ("popularity", "duration_ms", "danceability", "energy", "tempo"))
