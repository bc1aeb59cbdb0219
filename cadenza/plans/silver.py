"""Silver: validated, typed track credits joined to artists and ranked within decade.

``enrich`` is the pure core: tracks and artists in, silver rows out.  The
plan is one scan of each input, a filter, a generator, a (broadcast or
salted) left join and a broadcast rank lookup; nothing is collected.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.credits import attach_artists, split_credits
from cadenza.operators.quality import valid_rows, validation_audit
from cadenza.operators.ranking import rank_within
from cadenza.operators.typed import cast_tracks
from cadenza.plans.quality import VALID_TRACKS_CTE, list_items_sql
from cadenza.sources.layers import read_layer, stamp_date, write_date, write_layer
from cadenza.sources.tables import read_table, scratch_path

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = dt.date(2024, 1, 15)


def rounded_mean_sql(x: str, digits: int, divisor: int = 1) -> str:
    """DuckDB form of the exact half-up rounded mean (values are non-negative here)."""
    p = 10**digits
    s = f"sum(round({x} * 1000000)::HUGEINT)"
    n = f"(count({x})::HUGEINT * {1000000 * divisor})"
    return f"((2 * {s} * {p} + {n}) // nullif(2 * {n}, 0))::DOUBLE / {p}"


# Silver rows (without rank) as DuckDB common table expressions.
SILVER_CTE = f"""{VALID_TRACKS_CTE.strip()},
credits AS (SELECT t.*, unnest({list_items_sql('t.id_artists')}) AS artist_id FROM typed t WHERE id_artists IS NOT NULL),
silver AS (
  SELECT c.*, a.name AS artist_name, CAST(a.followers AS DOUBLE) AS artist_followers,
         CAST(a.popularity AS INTEGER) AS artist_popularity, a.genres AS artist_genres
  FROM credits c LEFT JOIN artists a ON a.id = c.artist_id
),
genre_rows AS (
  SELECT * EXCLUDE (g), g AS genre
  FROM (SELECT *, unnest(list_filter({list_items_sql('artist_genres')}, lambda x: x <> '')) AS g
        FROM silver WHERE artist_genres IS NOT NULL AND artist_genres <> '[]')
)"""

REFINE_TRACKS_ENRICHED_SQL = f"""
WITH {SILVER_CTE}
SELECT artist_id, id, name, popularity, duration_ms, explicit, artists, id_artists, release_date, danceability,
       energy, key, loudness, mode, valence, tempo, time_signature, exported_at, release_year, decade, artist_name,
       artist_followers, artist_popularity, artist_genres,
       CAST(rank() OVER (PARTITION BY decade ORDER BY popularity DESC) AS INTEGER) AS rank_in_decade,
       2024 AS year, 1 AS month, 15 AS day
FROM silver
"""

SILVER_COLUMNS = (
    "artist_id", "id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists",
    "release_date", "danceability", "energy", "key", "loudness", "mode", "valence", "tempo",
    "time_signature", "exported_at", "release_year", "decade", "artist_name", "artist_followers",
    "artist_popularity", "artist_genres", "rank_in_decade", "year", "month", "day",
)


def credit_rows(tracks: DataFrame, artists: DataFrame, **join_options) -> DataFrame:
    """Valid, typed tracks split into credits and joined to artists (no rank, delivery date kept)."""
    typed = cast_tracks(valid_rows(tracks))
    return attach_artists(split_credits(typed), artists, **join_options)


def rank_histogram(tracks: DataFrame, artists: DataFrame, **join_options) -> DataFrame:
    """Silver rows per (decade, popularity) without joining the whole artist table.

    A credit becomes as many silver rows as there are artist rows with its
    id (one when there is none), so only the repeated artist ids - a small
    part of the table - need to meet the credits.
    """
    from cadenza.operators.joins import lookup_join

    credits = split_credits(cast_tracks(valid_rows(tracks))).select("decade", "popularity", "artist_id")
    copies = artists.groupBy(F.col("id").alias("artist_id")).agg(F.count(F.lit(1)).alias("__copies"))
    repeated = copies.where(F.col("__copies") > 1)
    weighted = lookup_join(credits, repeated, "artist_id", "left", **join_options)
    return weighted.groupBy("decade", "popularity").agg(
        F.sum(F.coalesce(F.col("__copies"), F.lit(1))).alias("__n")
    )


def enrich(
    tracks: DataFrame,
    artists: DataFrame,
    run_date: dt.date | None = DEFAULT_RUN_DATE,
    rank: bool = True,
    **join_options,
) -> DataFrame:
    """Silver rows in their stored column order.

    ``rank`` adds ``rank_in_decade``; ``run_date`` replaces the delivery
    date in ``year, month, day`` (``None`` keeps each row's own).
    """
    if "lookup_rows" not in join_options:
        # Both joins below look up at most one row per artist row: count the artist table once.
        join_options = {**join_options, "lookup_rows": artists.count()}
    rows = credit_rows(tracks, artists, **join_options)
    if rank:
        histogram = rank_histogram(tracks, artists, **join_options)
        rows = rank_within(rows, "decade", "popularity", "rank_in_decade", histogram=histogram)
    else:
        rows = rows.withColumn("rank_in_decade", F.lit(None).cast("int"))
    if run_date is not None:
        rows = stamp_date(rows, run_date)
    present = [c for c in SILVER_COLUMNS if c in rows.columns]
    return rows.select(*present)


def silver_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver over the input tables without the rank, as the marts read it."""
    tracks = read_table(spark, tables_dir, "tracks")
    artists = read_table(spark, tables_dir, "artists")
    return enrich(tracks, artists, run_date=DEFAULT_RUN_DATE, rank=False).drop("rank_in_decade")


def refine(
    tracks: DataFrame,
    artists: DataFrame,
    silver_root: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
    num_files: int | None = None,
) -> DataFrame:
    """Validate, enrich and write silver for ``run_date``; returns what was written.

    The whole silver layer is replaced, since it is always built from all
    tracks given.  The counts before and after validation come from one
    aggregation over the columns the rules read.
    """
    seen = validation_audit(tracks).first()
    log.info("tracks before validation: %d, after: %d", seen["rows_in"], seen["rows_kept"])
    silver = enrich(tracks, artists, run_date=run_date)
    write_layer(silver, silver_root, num_files=num_files, replace="all")
    return read_layer(tracks.sparkSession, silver_root, schema=silver.schema).select(*silver.columns)


def refine_tracks_enriched(spark: SparkSession, tables_dir: str, silver_root: str | None = None) -> DataFrame:
    """Write silver from the input tables for the default run date and read it back."""
    root = silver_root or scratch_path(spark, "silver")
    return refine(read_table(spark, tables_dir, "tracks"), read_table(spark, tables_dir, "artists"), root)


def rank_in_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silver row's rank by popularity within its decade (ties share a rank)."""
    tracks = read_table(spark, tables_dir, "tracks")
    artists = read_table(spark, tables_dir, "artists")
    rows = credit_rows(tracks, artists).select("id", "artist_id", "decade", "popularity")
    return rank_within(rows, "decade", "popularity", "rank_in_decade", histogram=rank_histogram(tracks, artists))


def refine_delivery_day(
    spark: SparkSession,
    tables_dir: str,
    delivery: dt.date = dt.date(2026, 9, 1),
    silver_root: str | None = None,
) -> DataFrame:
    """Refine one delivery day into its own silver partition; other days stay as they are."""
    tracks = read_table(spark, tables_dir, "tracks").where(
        (F.col("year") == delivery.year) & (F.col("month") == delivery.month) & (F.col("day") == delivery.day)
    )
    artists = read_table(spark, tables_dir, "artists")
    root = silver_root or scratch_path(spark, "silver-days")
    silver = enrich(tracks, artists, run_date=delivery)
    write_date(silver, root, delivery)
    columns = [
        "artist_id", "id", "name", "popularity", "duration_ms", "release_date", "danceability", "energy",
        "tempo", "exported_at", "release_year", "decade", "artist_name", "artist_followers",
        "artist_popularity", "artist_genres", "rank_in_decade", "year", "month", "day",
    ]
    return read_layer(spark, root, delivery).select(*columns)
