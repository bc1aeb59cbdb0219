"""Approximate counts and quantiles over silver and raw tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import delivery_date
from cadenza.operators import approx as approx_ops
from cadenza.operators.credits import explode_genres
from cadenza.plans.silver import silver_rows
from cadenza.sources.tables import read_table


def approx_distinct_artists_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: silver rows and an estimate of distinct non-empty credited artist ids."""
    rows = silver_rows(spark, tables_dir).where(F.col("decade").isNotNull())
    artist = F.when(F.col("artist_id") != "", F.col("artist_id"))
    return approx_ops.approx_distinct(rows, "decade", artist, out="approx_artists")


def approx_popularity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per decade: silver rows and approximate popularity quartiles and 90th percentile."""
    rows = silver_rows(spark, tables_dir).where(F.col("decade").isNotNull())
    return approx_ops.approx_quantiles(rows, "decade", "popularity", (25, 50, 75, 90))


def approx_genre_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genres carrying at least one percent of genre-weighted silver rows."""
    tokens = explode_genres(silver_rows(spark, tables_dir)).select("genre")
    return approx_ops.heavy_hitters(tokens, "genre", 0.01).select("genre", "est_count", "total")


def approx_distinct_ids_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: rows and an estimate of distinct track ids."""
    tracks = read_table(spark, tables_dir, "tracks").withColumn("delivery_date", delivery_date())
    return approx_ops.approx_distinct(tracks, "delivery_date", F.col("id"), out="approx_ids")
