"""A stored catalogue after a delivery was taken back, and after it came again."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.functions.dates import delivery_date
from cadenza.operators.versions import latest_versions
from cadenza.plans import deliveries
from cadenza.plans.marts import MART_BUILDERS
from cadenza.plans.silver import enrich
from cadenza.sources.layers import read_layer
from cadenza.sources.snapshots import finished, read_snapshot
from cadenza.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for

DATABASE = "test_standing"


def bag(df):
    return Counter(map(str, df.select(*sorted(df.columns)).collect()))


def contents(spark, root):
    """Rows of everything that is stored over the deliveries."""
    marts = {name: bag(spark.read.parquet(f"{root}/marts/{name}")) for name in MART_BUILDERS}
    return {"current": bag(read_snapshot(spark, f"{root}/current")), "silver": bag(read_layer(spark, f"{root}/silver"))} | marts


def rebuilt(tracks, artists):
    silver = enrich(tracks, artists).persist()
    marts = {name: bag(build(silver)) for name, build in MART_BUILDERS.items()}
    return {"current": bag(latest_versions(tracks)), "silver": bag(silver)} | marts


def test_only_delivery_is_withdrawn(spark, small_dir, tmp_path):
    root, date = str(tmp_path / "standing"), dt.date(2026, 9, 1)
    tracks, artists = (read_table(spark, small_dir, name) for name in ("tracks", "artists"))
    one = tracks.where(delivery_date() == F.lit(date)).limit(50)
    deliveries.build(one.limit(0), artists, root, DATABASE)
    assert deliveries.withdraw(spark, artists, root, DATABASE, date).count() == 0
    deliveries.deliver(one, artists, root, DATABASE, date)
    assert read_snapshot(spark, f"{root}/current").count() == one.select("id").distinct().count() > 0
    report = deliveries.withdraw(spark, artists, root, DATABASE, date)
    assert {r["outcome"] for r in report.collect()} == {"removed"}
    assert read_snapshot(spark, f"{root}/current").isEmpty()


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_withdrawn_delivery_leaves_no_trace_and_can_come_again(spark, request, tmp_path, tables):
    tables_dir, root = request.getfixturevalue(tables), str(tmp_path / "standing")
    tracks, artists = (read_table(spark, tables_dir, name) for name in ("tracks", "artists"))
    date = tracks.agg(F.max(delivery_date())).first()[0]
    report = deliveries.withdraw_delivery(spark, tables_dir, root=root, database=DATABASE)
    assert_same_rows(report, duck_for(tables_dir), deliveries.WITHDRAW_DELIVERY_SQL)
    after = contents(spark, root)
    assert after == rebuilt(tracks.where(delivery_date() != F.lit(date)), artists)

    for again in (date, dt.date(1999, 1, 1)):
        assert deliveries.withdraw(spark, artists, root, DATABASE, again).count() == 0
    assert contents(spark, root) == after and len(finished(spark, f"{root}/current")) == 2

    deliveries.deliver(tracks.where(delivery_date() == F.lit(date)), artists, root, DATABASE, date)
    assert contents(spark, root) == rebuilt(tracks, artists)


def test_withdrawing_stores_silver_once_before_it_replaces_the_layer(spark, small_dir, monkeypatch):
    purposes = []

    def stored(df, purpose):
        purposes.append(purpose)
        return store(df, purpose)

    store = deliveries.stored
    monkeypatch.setattr(deliveries, "stored", stored)
    deliveries.withdraw_delivery(spark, small_dir, database="silver_once")
    assert [p for p in purposes if p.startswith("silver")] == ["silver-rows"]
