"""Finding tracks: recommendations by sound, and the word index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cadenza.operators.neighbours import nearest_neighbours
from cadenza.operators.search import search_index, write_index
from cadenza.plans.versions import current_valid
from cadenza.sources.tables import read_table, scratch_path, stored

SOUND_FEATURES = ("danceability", "energy", "tempo", "duration_ms")


def similar_tracks(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For every current track, the ``k`` others that sound most alike, nearest first."""
    tracks = current_valid(read_table(spark, tables_dir, "tracks"), ("id", *SOUND_FEATURES))
    found = nearest_neighbours(tracks, SOUND_FEATURES, k)
    return found.select("id", "position", "similar_id", "distance")


def track_search_index(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store the index of title and artist words over current tracks in ``root``, and return it."""
    root = root or scratch_path(spark, "search-index")
    tracks = stored(current_valid(read_table(spark, tables_dir, "tracks"), ("id", "name", "popularity", "id_artists")), "current-tracks")
    write_index(search_index(tracks, read_table(spark, tables_dir, "artists")), root)
    return spark.read.parquet(root).drop("bucket")
