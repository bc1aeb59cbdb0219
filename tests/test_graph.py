"""Collaboration graph: edges against SQL, components and rank against brute force."""

import math
import random
from collections import Counter, defaultdict

from cadenza.operators import graph as graph_ops
from cadenza.plans import graph
from cadenza.plans.quality import artist_genre_tokens
from tests.conftest import assert_same_rows


def test_edges_match_duckdb_sql(spark, sf_dir, duck):
    assert_same_rows(graph.artist_collaboration_edges(spark, sf_dir), duck, graph.ARTIST_COLLABORATION_EDGES_SQL)


def _adjacency(rows):
    adj = defaultdict(set)
    for r in rows:
        adj[r["artist_a"]].add(r["artist_b"])
        adj[r["artist_b"]].add(r["artist_a"])
    return adj


def test_components_match_brute_force(spark, sf_dir):
    edges = graph.artist_collaboration_edges(spark, sf_dir).collect()
    adj = _adjacency(edges)
    want = {}
    for v in adj:
        if v in want:
            continue
        seen, stack = {v}, [v]
        while stack:
            for w in adj[stack.pop()]:
                if w not in seen:
                    seen.add(w)
                    stack.append(w)
        label = min(seen)
        for w in seen:
            want[w] = (label, len(seen))
    got = {r["artist_id"]: (r["component_id"], r["component_size"]) for r in graph.artist_collaboration_components(spark, sf_dir).collect()}
    assert got == want


def test_rank_matches_power_iteration(spark, sf_dir):
    edges = graph.artist_collaboration_edges(spark, sf_dir).collect()
    adj = _adjacency(edges)
    n = len(adj)
    r = {v: 1.0 / n for v in adj}
    for _ in range(20):
        r = {v: 0.15 / n + 0.85 * sum(r[u] / len(adj[u]) for u in adj[v]) for v in adj}
    got = {x["artist_id"]: x for x in graph.artist_collaboration_rank(spark, sf_dir).collect()}
    assert set(got) == set(adj)
    for v in adj:
        assert got[v]["degree"] == len(adj[v])
        assert math.isclose(got[v]["rank"], r[v], rel_tol=1e-9)
    assert math.isclose(sum(x["rank"] for x in got.values()), 1.0, rel_tol=1e-9)


import pytest


@pytest.mark.parametrize("hub_degree", [1000, 3, 2])
def test_two_hop_matches_brute_force(spark, sf_dir, hub_degree):
    edges = graph.artist_collaboration_edges(spark, sf_dir).collect()
    adj = _adjacency(edges)
    want = {}
    for v, ns in adj.items():
        reach = set(ns)
        for u in ns:
            reach |= adj[u]
        reach.discard(v)
        want[v] = (len(ns), len(reach))
    got = {
        r["artist_id"]: (r["nb_direct"], r["nb_within_two"])
        for r in graph.two_hop_collaborators(spark, sf_dir, hub_degree=hub_degree).collect()
    }
    assert got == want
    assert max(d for d, _ in want.values()) >= 3, "some artists have several collaborators"


def test_two_hop_compares_hub_sets_in_tiles(spark, monkeypatch):
    monkeypatch.setattr(graph_ops, "TILE_SETS", 7)
    monkeypatch.setattr(graph_ops, "TASK_PAIRS", 50)
    rng = random.Random(3)
    pairs = {tuple(sorted((f"h{rng.randrange(12):02}", f"v{rng.randrange(90):02}"))) for _ in range(300)}
    pairs |= {tuple(sorted(rng.sample([f"v{n:02}" for n in range(90)], 2))) for _ in range(60)} | {("h00", "h01"), ("h02", "h03")}
    edges = spark.createDataFrame(sorted(pairs), "artist_a string, artist_b string")
    adj = _adjacency(edges.collect())
    want = {v: (len(ns), len(set().union(ns, *(adj[u] for u in ns)) - {v})) for v, ns in adj.items()}
    counts = graph_ops.two_hop_counts(edges, hub_degree=10, broadcast_max_rows=0)
    assert {r["artist_id"]: (r["nb_direct"], r["nb_within_two"]) for r in counts.collect()} == want


def test_hub_spread_gives_the_same_ranks(spark, sf_dir):
    from cadenza.operators.graph import collaboration_rank

    edges = graph.artist_collaboration_edges(spark, sf_dir)
    ra = {r["artist_id"]: r["rank"] for r in collaboration_rank(edges, hub_degree=3).collect()}
    rb = {r["artist_id"]: r["rank"] for r in collaboration_rank(edges).collect()}
    assert ra.keys() == rb.keys() and all(math.isclose(ra[k], rb[k], rel_tol=1e-9) for k in ra)


def test_long_path_and_star_are_one_component_each(spark):
    from cadenza.operators.graph import connected_components

    path = [(f"p{i:04d}", f"p{i + 1:04d}") for i in range(1500)]
    star = [("s", f"t{i}") for i in range(300)]
    edges = spark.createDataFrame(path + star, "artist_a string, artist_b string")
    got = {(r["component_id"], r["component_size"]) for r in connected_components(edges).collect()}
    assert got == {("p0000", 1501), ("s", 301)}


def test_missing_genres_spread_outward(spark, odd_dir):
    edges = [tuple(r)[:2] for r in graph.artist_collaboration_edges(spark, odd_dir).collect()]
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    held = defaultdict(set)
    for r in artist_genre_tokens(spark, odd_dir).collect():
        held[r["id"]].add(r["genre"])
    want, number = {}, 1
    while True:
        filled = {}
        for artist in near.keys() - held.keys():
            votes = Counter(g for n in near[artist] if n in held for g in held[n])
            if votes:
                genre = min(votes, key=lambda g: (-votes[g], g.encode()))
                filled[artist] = (genre, number, votes[genre])
        if not filled:
            break
        want |= filled
        held |= {a: {v[0]} for a, v in filled.items()}
        number += 1
    assert number > 2
    got = graph.infer_missing_genres(spark, odd_dir).collect()
    assert len(got) == len(want) and {r[0]: tuple(r)[1:] for r in got} == want


def test_labels_reach_the_end_of_a_path(spark):
    edges = spark.createDataFrame([(f"v{k:02}", f"v{k + 1:02}") for k in range(12)] + [("x", "y")], "artist_a string, artist_b string")
    labels = spark.createDataFrame([("v00", "pop"), ("elsewhere", "rock"), ("x", None)], "artist_id string, label string")
    got = graph_ops.spread_labels(edges, labels).collect()
    assert {tuple(r) for r in got} == {(f"v{k:02}", "pop", k, 1) for k in range(1, 13)}
