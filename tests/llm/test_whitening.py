"""Whitened vectors against NumPy on all rows, with copies, odd rows and vectors of unequal length."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import whitening

SCHEMA = "vec_id bigint, vector array<bigint>, n string"


def invented():
    rng = np.random.default_rng(8)
    table = (rng.normal(size=(60, 6)) @ rng.normal(size=(6, 6)) * 50).astype(int) + 1_000_000
    vectors = [*table.tolist(), *[table[0].tolist()] * 40, table[1].tolist()[:4]]
    return list(enumerate(vectors))


@pytest.mark.parametrize("count_copies", [True, False])
def test_equals_numpy_on_all_rows(spark, monkeypatch, count_copies):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rows = invented()
    table = np.array([v + [0] * (6 - len(v)) for _, v in rows])
    fit = table if count_copies else np.unique(table, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-values)[:3]
    want = (table - sums / n) @ directions[:, order] / np.sqrt(values[order])

    odd = [(900, None), (901, []), (902, [1, None, 3, 4, 5, 6]), (None, rows[3][1])]
    vectors = spark.createDataFrame([(*r, "old") for r in rows + (odd[:3] if count_copies else odd)], SCHEMA).repartition(5)
    found = whitening.whiten(vectors, 3, count_copies).collect()
    assert len(found) == len(rows) + (not count_copies)
    got = np.array([r["whitened"] for r in sorted((r for r in found if r["vec_id"] is not None), key=lambda r: r["vec_id"])])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-6)
    for r in found:
        if r["vec_id"] is not None:
            assert r["n"] == n and r["deviation"] == ((n * table[r["vec_id"]] - sums) ** 2).sum()
        assert r["identity_error"] < 1e-6 and np.allclose(r["explained"], values[order] / values.sum())


def test_equal_vectors_have_no_components(spark):
    same = spark.range(5).select(F.col("id").alias("vec_id"), F.array(F.lit(7), F.lit(8)).cast("array<bigint>").alias("vector"))
    assert [(r["deviation"], r["whitened"]) for r in whitening.whiten(same).collect()] == [(0, [])] * 5
    assert whitening.whiten(same.limit(0)).count() == 0
