"""Collaboration graph plans over current valid tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import graph as graph_ops
from cadenza.operators.credits import genre_tokens
from cadenza.plans.versions import CURRENT_VALID_CTE, current_valid
from cadenza.plans.quality import list_items_sql
from cadenza.sources.tables import read_table

ARTIST_COLLABORATION_EDGES_SQL = f"""
WITH {CURRENT_VALID_CTE.strip()},
sets AS (
  SELECT l.id, list_sort(list_distinct(list_filter({list_items_sql('l.id_artists')}, lambda x: x <> ''))) AS a
  FROM current c JOIN latest l USING (id)),
credits AS (SELECT id, unnest(a) AS artist FROM sets)
SELECT x.artist AS artist_a, y.artist AS artist_b, count(DISTINCT x.id) AS nb_tracks
FROM credits x JOIN credits y ON x.id = y.id AND x.artist < y.artist
GROUP BY 1, 2
"""


def _edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph_ops.collaboration_edges(current_valid(read_table(spark, tables_dir, "tracks"), ("id", "id_artists")), unique_ids=True)


def artist_collaboration_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of artists credited together on current tracks, with shared tracks."""
    return _edges(spark, tables_dir)


def artist_collaboration_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected components of the collaboration graph."""
    return graph_ops.connected_components(_edges(spark, tables_dir))


def artist_collaboration_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank of every artist in the collaboration graph after 20 iterations."""
    return graph_ops.collaboration_rank(_edges(spark, tables_dir))


def two_hop_collaborators(spark: SparkSession, tables_dir: str, hub_degree: int = 256) -> DataFrame:
    """Direct collaborators and artists within two collaboration steps, for every artist in an edge."""
    return graph_ops.two_hop_counts(_edges(spark, tables_dir), hub_degree=hub_degree)


def infer_missing_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commonest genre among collaborators for artists without any, spreading outward through the graph."""
    genres = genre_tokens(read_table(spark, tables_dir, "artists")).select(F.col("id").alias("artist_id"), F.col("genre").alias("label"))
    return graph_ops.spread_labels(_edges(spark, tables_dir), genres).withColumnRenamed("label", "genre")
