"""Nearest neighbours against all distances, over many small cells."""

import math

import numpy as np
import pytest

from cadenza.operators import neighbours
from cadenza.plans import recommend
from cadenza.plans.versions import current_valid
from cadenza.sources.tables import read_table


def check(rows, table, k=10):
    """``rows`` are the true nearest among ``table`` (id: features), whatever the order of ties."""
    ids = list(table)
    if not ids:
        assert not rows
        return
    x = np.array([table[i] for i in ids], dtype=float)
    spread = x.std(axis=0)
    x = (x - x.mean(axis=0)) / np.where(spread > 0, spread, np.inf)
    at = {i: n for n, i in enumerate(ids)}
    found = {}
    for r in rows:
        found.setdefault(r["id"], []).append((r["position"], r["similar_id"], r["distance"]))
    assert len(found) == (len(ids) if len(ids) > 1 else 0)
    for i, near in found.items():
        true = np.sqrt(((x - x[at[i]]) ** 2).sum(axis=1))
        near.sort()
        assert [p for p, _, _ in near] == list(range(1, min(k, len(ids) - 1) + 1))
        others = [s for _, s, _ in near]
        assert i not in others and len(set(others)) == len(others)
        assert np.allclose([d for _, _, d in near], [true[at[s]] for s in others], atol=1e-9)
        assert np.allclose([d for _, _, d in near], np.sort(np.delete(true, at[i]))[: len(near)], atol=1e-9)


@pytest.mark.parametrize("cell_points", [5, 40, 2_000])
def test_neighbours_are_the_nearest(spark, monkeypatch, cell_points):
    monkeypatch.setattr(neighbours, "CELL_POINTS", cell_points)
    rng = np.random.default_rng(5)
    table = {f"t{n}": [float(v) for v in rng.normal(size=3).round(1)] + [1.0] for n in range(300)}
    table |= {f"same{n}": [0.5, 0.5, 0.5, 1.0] for n in range(30)} | {"far": [90.0, -50.0, 7.0, 1.0]}
    odd = [("gap", None, 1.0, 1.0, 1.0), ("nan", float("nan"), 1.0, 1.0, 1.0), ("inf", 1.0, float("inf"), 1.0, 1.0)]
    df = spark.createDataFrame([(i, *v) for i, v in table.items()] + odd, "id string, a double, b double, c double, d double").repartition(4)
    check(neighbours.nearest_neighbours(df, "abcd").collect(), table)
    for n in (0, 1, 3):
        few = dict(list(table.items())[:n])
        check(neighbours.nearest_neighbours(df.where(df.id.isin(*few, "nan")), "abcd").collect(), few)


def test_near_rows_are_not_stored_in_between(spark, monkeypatch):
    sizes, store = [], neighbours.stored

    def counted(df, purpose):
        table = store(df, purpose)
        sizes.append(table.count())
        return table

    monkeypatch.setattr(neighbours, "stored", counted)
    df = spark.range(100).selectExpr("string(id) AS id", "double(id * id) AS a", "double(id % 7) AS b")
    assert neighbours.nearest_neighbours(df, "ab").count() == 1000
    assert max(sizes) == 100


def test_similar_tracks(spark, small_dir):
    tracks = current_valid(read_table(spark, small_dir, "tracks"), ("id", *recommend.SOUND_FEATURES)).collect()
    table = {r[0]: list(r[1:]) for r in tracks if None not in tuple(r) and all(map(math.isfinite, r[1:]))}
    check(recommend.similar_tracks(spark, small_dir).collect(), table)
