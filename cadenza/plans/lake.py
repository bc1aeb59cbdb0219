"""The catalogue jobs chained through storage: deliveries to raw, raw to silver, silver to marts.

Each job reads only what the one before stored, so any of them can be run
again on its own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans.ingest import DEFAULT_RUN_DATE, ingest
from cadenza.plans.marts import publish
from cadenza.plans.silver import refine
from cadenza.sources.layers import read_layer
from cadenza.sources.tables import read_table, scratch_path

LANDED_SILVER_COLUMNS = (
    "artist_id", "id", "name", "popularity", "duration_ms", "release_date", "danceability", "energy", "tempo",
    "release_year", "decade", "artist_name", "artist_followers", "artist_popularity", "artist_genres",
    "rank_in_decade", "year", "month", "day",
)


def refine_landed(spark: SparkSession, root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """Silver in ``<root>/silver/tracks_enriched`` from the raw partitions of ``run_date`` in ``<root>/raw``."""
    tracks, artists = (read_layer(spark, f"{root}/raw/{name}", run_date) for name in ("tracks", "artists"))
    return refine(tracks, artists, f"{root}/silver/tracks_enriched", run_date)


def refine_landed_layer(
    spark: SparkSession, tables_dir: str, root: str | None = None, run_date: dt.date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Land the CSV deliveries and the artist table, then build silver from what was landed."""
    root = root or scratch_path(spark, "lake")
    ingest(read_table(spark, tables_dir, "track_files"), read_table(spark, tables_dir, "artists"), f"{root}/raw", run_date)
    return refine_landed(spark, root, run_date).select(*LANDED_SILVER_COLUMNS)


def refresh_marts_from_files(
    spark: SparkSession,
    tables_dir: str,
    root: str | None = None,
    run_date: dt.date = DEFAULT_RUN_DATE,
    database: str = "cadenza_refreshed",
) -> DataFrame:
    """All three jobs in turn; the rows that each stored dataset holds afterwards."""
    root = root or scratch_path(spark, "lake")
    silver = refine_landed_layer(spark, tables_dir, root, run_date)
    marts = publish(silver, database, f"{root}/marts").collect()
    rows = [("raw", name, read_layer(spark, f"{root}/raw/{name}", run_date).count()) for name in ("tracks", "artists")]
    rows += [("silver", "tracks_enriched", silver.count()), *(("mart", r["mart"], r["nb_rows"]) for r in marts)]
    return spark.createDataFrame(rows, "layer string, dataset string, nb_rows bigint")
