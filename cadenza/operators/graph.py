"""The artist collaboration graph.

Edges come from current tracks: every two different artists credited on one
track.  Pairs are generated inside each row from the track's own (short)
credit list with array functions, so no self-join is needed, and counted by a
map-side combined aggregation.  Iterative algorithms (components, rank) are
a join and an aggregation per step; every few steps the state is
checkpointed to the shared folder, which cuts the lineage and lets a lost
executor resume from the last checkpoint.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.lists import ordered_pairs, parse_list
from cadenza.operators import components
from cadenza.sources.tables import ensure_checkpoint_dir, stored


def artist_set() -> Column:
    """A track's distinct non-empty credited ids, sorted in binary order; empty for a NULL list."""
    items = F.array_sort(F.array_distinct(F.filter(parse_list("id_artists"), lambda x: x != F.lit(""))))
    return F.coalesce(items, F.array().cast("array<string>"))


def credit_sets(tracks: DataFrame) -> DataFrame:
    """``id, artists``: each track's credit set."""
    return tracks.select("id", artist_set().alias("artists"))


def collaboration_edges(tracks: DataFrame, unique_ids: bool = False) -> DataFrame:
    """``artist_a < artist_b`` with the number of distinct tracks crediting both.

    A track's pairs are distinct, so with ``unique_ids`` (as current tracks
    have) rows are counted as they come; repeated ids are collapsed first.
    """
    sets = credit_sets(tracks).where(F.size("artists") >= 2)
    pairs = ordered_pairs("artists", "artist_a", "artist_b")
    edges = sets.select("id", F.explode(pairs).alias("e")).select("id", "e.artist_a", "e.artist_b")
    edges = edges if unique_ids else edges.distinct()
    return edges.groupBy("artist_a", "artist_b").agg(F.count(F.lit(1)).alias("nb_tracks"))


def both_ways(edges: DataFrame) -> DataFrame:
    """Directed (src, dst) arcs in both directions from undirected edges."""
    a = edges.select(F.col("artist_a").alias("src"), F.col("artist_b").alias("dst"))
    b = edges.select(F.col("artist_b").alias("src"), F.col("artist_a").alias("dst"))
    return a.unionByName(b)


def _checkpointed(df: DataFrame, step: int, every: int) -> DataFrame:
    if step % every == 0:
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)
    return df


class SpreadArcs:
    """Arcs whose hub sources are spread over ``salts`` sub-keys, built once for an iterative job.

    Each step joins the arcs with one row per vertex (a label or a rank).  A
    hub's arcs would all meet its row in one task; here they carry a salt,
    and the hub's row is copied once per salt, so the hub is split over
    ``salts`` tasks in every step.  Hubs are the vertices of degree at least
    ``hub_degree``.
    """

    def __init__(self, edges: DataFrame, hub_degree: int = 1000, salts: int = 32):
        arcs = both_ways(edges)
        self.degrees = arcs.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("degree")).persist()
        self.salts = salts
        self.hub_degree = hub_degree
        is_hub = F.col("degree") >= hub_degree
        flags = self.degrees.select(F.col("v").alias("src"), is_hub.alias("__hub"))
        from cadenza.operators.joins import lookup_join

        flagged = lookup_join(arcs, flags, "src", "inner")
        self.arcs = flagged.select(
            "src",
            "dst",
            F.when(F.col("__hub"), F.pmod(F.monotonically_increasing_id(), F.lit(salts))).otherwise(F.lit(0)).alias(
                "__salt"
            ),
        ).persist()

    def send(self, state: DataFrame, value: str) -> DataFrame:
        """``(src, dst, value)`` for every arc, joining ``state`` (columns ``v``, ``value``) on the source."""
        copies = state.join(self.degrees.select("v", "degree"), "v").select(
            F.col("v").alias("src"),
            value,
            F.explode(
                F.when(F.col("degree") >= self.hub_degree, F.sequence(F.lit(0), F.lit(self.salts - 1))).otherwise(
                    F.array(F.lit(0))
                )
            ).alias("__salt"),
        )
        return self.arcs.join(copies, ["src", "__salt"]).drop("__salt")

    def release(self) -> None:
        self.arcs.unpersist()
        self.degrees.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """``artist_id, component_id, component_size``; the component id is its least artist id."""
    labels = components.connected_components(edges, "artist_a", "artist_b")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("vertex").alias("artist_id"), F.col("component").alias("component_id"), "component_size"
    )


def collaboration_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85, checkpoint_every: int = 5, hub_degree: int = 1000
) -> DataFrame:
    """``artist_id, degree, rank``: rank propagated over unweighted edges for a fixed number of steps."""
    graph = SpreadArcs(edges, hub_degree)
    degrees = graph.degrees
    n = degrees.count()
    ranks = degrees.select("v", "degree", F.lit(1.0 / n).alias("rank"))
    for step in range(1, iterations + 1):
        share = ranks.select("v", (F.col("rank") / F.col("degree")).alias("share"))
        sent = graph.send(share, "share").groupBy(F.col("dst").alias("v")).agg(F.sum("share").alias("received"))
        ranks = degrees.join(sent, "v", "left").select(
            "v",
            "degree",
            (F.lit((1 - damping) / n) + F.lit(damping) * F.coalesce("received", F.lit(0.0))).alias("rank"),
        )
        ranks = _checkpointed(ranks, step, checkpoint_every)
    result = ranks.select(F.col("v").alias("artist_id"), "degree", "rank")
    result = _checkpointed(result, 0, 1)
    graph.release()
    return result


# Distinct hub sets of one tile, on average; tiles are compared in pairs, a task each.
TILE_SETS = 8_000
# Two-step pairs that one task lists, on average.
TASK_PAIRS = 2_000_000


def _members_sharing(sets: DataFrame) -> DataFrame:
    """``key, behind``: for each distinct hub set, the members of all sets that share a hub with it.

    Every two sets have to be compared, so they meet in tiles of about
    ``TILE_SETS``, as rows of bits: no pair of sets is a row anywhere.
    """
    tiles = -(-sets.count() // TILE_SETS) or 1
    tiled = sets.withColumn("tile", F.pmod(F.xxhash64("key"), F.lit(tiles)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    asked = tiled.select("key", "hubs", "tile", every.alias("other"))
    held = tiled.select("members", "hubs", F.col("tile").alias("other"), every.alias("tile"))

    def compare(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or held.empty:
            return pd.DataFrame({"key": [], "behind": []})
        hubs, row = np.unique(np.concatenate(held["hubs"].to_list()), return_inverse=True)
        holds = np.zeros((len(hubs), len(held)), dtype=bool)
        holds[row, np.repeat(np.arange(len(held)), held["hubs"].map(len))] = True
        members = held["members"].to_numpy()
        behind = [members[holds[np.isin(hubs, own, assume_unique=True)].any(axis=0)].sum() for own in asked["hubs"]]
        return pd.DataFrame({"key": asked["key"], "behind": behind})

    pairs = asked.groupBy("tile", "other").cogroup(held.groupBy("tile", "other"))
    return pairs.applyInPandas(compare, "key string, behind bigint").groupBy("key").agg(F.sum("behind").alias("behind"))


def two_hop_counts(edges: DataFrame, hub_degree: int = 256, **join_options) -> DataFrame:
    """``artist_id, nb_direct, nb_within_two``: distinct neighbours and distinct artists within two steps.

    Listing every two-step pair would emit d² pairs around a vertex of
    degree d.  Instead the vertices of degree >= ``hub_degree`` are hubs:

    * two-step pairs through light centres (degree < ``hub_degree``) and
      direct neighbours are listed - at most ``hub_degree`` pairs per arc;
    * everything reached through hubs is counted, not listed: with H(v) the
      hubs adjacent to v, the vertices behind those hubs are exactly the w
      with H(w) ∩ H(v) non-empty, counted once per distinct hub set;
    * listed pairs are added only when they are not behind one of v's hubs.

    The count is exact for any ``hub_degree``; the threshold only moves work
    between listing and counting.
    """
    from cadenza.operators.joins import lookup_join

    edges = stored(edges.select("artist_a", "artist_b"), "edges")
    degree = both_ways(edges).groupBy(F.col("src").alias("artist_id")).agg(F.count(F.lit(1)).alias("nb_direct"))
    vertices = stored(degree.select(F.monotonically_increasing_id().alias("v"), "*"), "vertices")
    ends = vertices.select("artist_id", "v", (F.col("nb_direct") >= hub_degree).alias("hub"))
    half = lookup_join(edges.withColumnRenamed("artist_a", "artist_id"), ends, "artist_id", "inner", **join_options)
    half = half.select(F.col("artist_b").alias("artist_id"), F.col("v").alias("u"), F.col("hub").alias("u_hub"))
    whole = lookup_join(half, ends, "artist_id", "inner", **join_options).select("u", "u_hub", "v", F.col("hub").alias("v_hub"))
    back = whole.select(F.col("v").alias("u"), F.col("v_hub").alias("u_hub"), F.col("u").alias("v"), F.col("u_hub").alias("v_hub"))
    arcs = stored(whole.unionByName(back), "arcs")

    hubsets = arcs.where("v_hub").groupBy(F.col("u").alias("v"), F.col("u_hub").alias("hub")).agg(F.array_sort(F.collect_set("v")).alias("hubs"))
    hubsets = stored(hubsets.withColumn("key", F.array_join(F.col("hubs").cast("array<string>"), " ")), "hub-sets")
    sets = stored(hubsets.groupBy("key").agg(F.first("hubs").alias("hubs"), F.count(F.lit(1)).alias("members")), "distinct-hub-sets")
    behind = lookup_join(hubsets.select("v", "key"), stored(_members_sharing(sets), "behind-hubs"), "key", "inner", **join_options)

    # Each light centre with its neighbours and itself: any two of them are at most two steps apart.
    light = vertices.where(F.col("nb_direct") < hub_degree)
    size = light.agg(F.sum(F.col("nb_direct") * F.col("nb_direct"))).first()[0] or 0
    tasks = size // TASK_PAIRS + 1
    near = arcs.where("NOT u_hub").select("u", "v").unionByName(light.select(F.col("v").alias("u"), "v"))
    near = lookup_join(near, hubsets.where("NOT hub").select("v", "hubs"), "v", "left", **join_options).repartition(tasks, "u")
    listed = near.alias("x").join(near.alias("y"), "u").where("x.v < y.v").selectExpr("x.v", "x.hubs AS v_hubs", "y.v AS w", "y.hubs AS w_hubs")
    none = F.lit(None).cast("array<bigint>")
    between_hubs = arcs.where("u_hub AND v_hub AND u < v").select(F.col("u").alias("v"), none.alias("v_hubs"), F.col("v").alias("w"), none.alias("w_hubs"))
    listed = listed.unionByName(between_hubs)
    # Hubs may have long sets themselves, so these join the pairs only where they are compared.
    of_hubs = hubsets.where("hub")
    for end in ("v", "w"):
        listed = lookup_join(listed, of_hubs.select(F.col("v").alias(end), F.col("hubs").alias(f"{end}_own")), end, "left", **join_options)
    shared = F.arrays_overlap(F.coalesce("v_hubs", "v_own"), F.coalesce("w_hubs", "w_own"))
    outside = listed.where(~F.coalesce(shared, F.lit(False))).select("v", "w").repartition(tasks, "v", "w").distinct()
    extra = outside.select(F.explode(F.array("v", "w")).alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("extra"))

    # A vertex is itself behind each of its hubs.
    reached = F.coalesce(F.col("behind") - 1, F.lit(0)) + F.coalesce("extra", F.lit(0))
    counted = vertices.join(behind.select("v", "behind"), "v", "left").join(extra, "v", "left")
    return counted.select("artist_id", "nb_direct", reached.cast("bigint").alias("nb_within_two"))


def spread_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """``artist_id, label, round, nb_votes`` for the vertices of ``edges`` that ``labels`` (``artist_id, label``) lacks.

    In every round each vertex still without a label takes the one that most
    of its labelled neighbours hold, the least in binary order if several do.
    These neighbours all got theirs in the round before, or the vertex would
    have been reached earlier.  So each round looks only at the edges that
    leave the last one's vertices, and every edge is used once in all.  It ends
    with the round that reaches nobody; vertices that no path links to a
    label give no row.
    """
    arcs = both_ways(edges).select(F.col("src").alias("artist_id"), F.col("dst").alias("other"))
    held = labels.where("label IS NOT NULL").select("artist_id", "label").distinct()
    known = stored(held.select("artist_id").distinct(), "labelled")
    open_arcs = stored(arcs.join(known.withColumnRenamed("artist_id", "other"), "other", "left_anti").select("artist_id", "other"), "open-arcs")
    found = None
    for number in count(1):
        votes = open_arcs.join(held, "artist_id").groupBy("other", "label").agg(F.count(F.lit(1)).alias("n"))
        best = votes.groupBy("other").agg(F.min(F.struct((-F.col("n")).alias("n"), "label")).alias("best"))
        filled = best.select(
            F.col("other").alias("artist_id"), "best.label", F.lit(number).alias("round"), (-F.col("best.n")).alias("nb_votes")
        )
        filled = stored(filled, "label-round")
        found = filled if found is None else found.unionByName(filled)
        if filled.isEmpty():
            return found
        held = filled.select("artist_id", "label")
        reached = filled.select(F.col("artist_id").alias("other"))
        open_arcs = stored(open_arcs.join(reached, "other", "left_anti").select("artist_id", "other"), "open-arcs")
