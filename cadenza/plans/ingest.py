"""Landing deliveries in the raw layer, and curating the brewery directory into the catalog."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.casts import lenient_integer
from cadenza.plans.quality import lenient_int_sql
from cadenza.sources import csv_lines
from cadenza.sources.catalog import write_table
from cadenza.sources.layers import read_layer, write_date
from cadenza.sources.tables import read_table, scratch_path

log = logging.getLogger(__name__)

DEFAULT_RUN_DATE = dt.date(2024, 1, 15)

CURATE_BREWERIES_SQL = f"""
SELECT name, state, {lenient_int_sql('id')} AS id, nullif(city, '') AS city FROM breweries
"""

BREWERY_COUNTS_BY_CITY_SQL = f"""
SELECT state, city, count(*) AS nb_rows, count(DISTINCT id) AS nb_ids FROM ({CURATE_BREWERIES_SQL}) GROUP BY ALL
"""


def parse_track_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed data lines of the track CSV deliveries as text columns."""
    lines = read_table(spark, tables_dir, "track_files")
    return csv_lines.parse_lines(csv_lines.classify_lines(lines))


def csv_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed lines of the track CSV deliveries with the reason."""
    lines = read_table(spark, tables_dir, "track_files")
    return csv_lines.malformed_lines(csv_lines.classify_lines(lines))


def ingest(
    track_lines: DataFrame,
    artists: DataFrame,
    raw_root: str,
    run_date: dt.date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Land CSV track lines and the artist table as raw layers for ``run_date``; report counts.

    Writes ``<raw_root>/tracks`` and ``<raw_root>/artists`` partitioned by
    the run date, replacing only that date, and the malformed lines under
    ``<raw_root>/quarantine/track_lines``.  The classified lines are
    persisted once so parsing, quarantine and counting read them a single time.
    """
    spark = track_lines.sparkSession
    classified = csv_lines.classify_lines(track_lines).persist()
    try:
        considered = classified.where(F.col("status") != "skipped").count()
        write_date(csv_lines.parse_lines(classified).drop("file", "line_no"), f"{raw_root}/tracks", run_date)
        write_date(csv_lines.malformed_lines(classified), f"{raw_root}/quarantine/track_lines", run_date)
    finally:
        classified.unpersist()
    write_date(artists, f"{raw_root}/artists", run_date)
    artists_read = artists.count()
    tracks_written = read_layer(spark, f"{raw_root}/tracks", run_date).count()
    artists_written = read_layer(spark, f"{raw_root}/artists", run_date).count()
    log.info("tracks: %d lines read, %d rows written; artists: %d read, %d written",
             considered, tracks_written, artists_read, artists_written)
    rows = [
        ("tracks", considered, tracks_written, run_date.year, run_date.month, run_date.day),
        ("artists", artists_read, artists_written, run_date.year, run_date.month, run_date.day),
    ]
    return spark.createDataFrame(
        rows, "dataset string, rows_read bigint, rows_written bigint, year int, month int, day int"
    )


def land_sources(tracks: DataFrame, artists: DataFrame, raw_root: str, run_date: dt.date = DEFAULT_RUN_DATE) -> None:
    """Land already-read sources (e.g. ``sources.files.read_csv`` and ``sources.catalog.read_jdbc``) as raw layers."""
    write_date(tracks, f"{raw_root}/tracks", run_date)
    write_date(artists, f"{raw_root}/artists", run_date)


def ingest_raw_layer(spark: SparkSession, tables_dir: str, raw_root: str | None = None) -> DataFrame:
    """Land the deliveries and the artist table for the default run date."""
    root = raw_root or scratch_path(spark, "raw")
    return ingest(read_table(spark, tables_dir, "track_files"), read_table(spark, tables_dir, "artists"), root)


def partition_counts(spark: SparkSession, raw_root: str, datasets=("tracks", "artists")) -> DataFrame:
    """Rows per dataset and date partition of a raw root."""
    parts = [
        read_layer(spark, f"{raw_root}/{name}").groupBy("year", "month", "day").agg(
            F.count(F.lit(1)).alias("nb_rows")
        ).select(F.lit(name).alias("dataset"), "year", "month", "day", "nb_rows")
        for name in datasets
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curate(breweries: DataFrame, database: str, folder: str | None = None) -> DataFrame:
    """Name, state and an integer id, partitioned by city, as the table ``breweries_curated``; read back from it."""
    curated = breweries.select("name", "state", lenient_integer("id", "int").alias("id"), "city")
    table = write_table(curated, database, "breweries_curated", folder, partition_by=["city"])
    return table.select("name", "state", "id", "city")


def curate_breweries(
    spark: SparkSession, tables_dir: str, database: str = "cadenza_catalog", folder: str | None = None
) -> DataFrame:
    """The brewery directory curated into ``<database>.breweries_curated``."""
    return curate(read_table(spark, tables_dir, "breweries"), database, folder)


def brewery_counts_by_city(spark: SparkSession, tables_dir: str, database: str = "cadenza_catalog") -> DataFrame:
    """Curated breweries per state and city partition."""
    curated = curate_breweries(spark, tables_dir, database)
    return curated.groupBy("state", "city").agg(
        F.count(F.lit(1)).alias("nb_rows"), F.countDistinct("id").alias("nb_ids")
    )
