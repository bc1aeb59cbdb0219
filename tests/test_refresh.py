"""Stored results that follow their inputs: silver after artist changes, and differences between mart publishes."""

import datetime as dt
from collections import Counter

from cadenza.operators.differences import row_changes
from cadenza.plans import refresh
from cadenza.plans.changes import apply_artist_changes
from cadenza.plans.silver import refine
from cadenza.sources.layers import read_layer
from cadenza.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for


def bag(df):
    return Counter(map(tuple, df.collect()))


def test_refreshed_silver_equals_a_full_rebuild(spark, odd_dir):
    got = refresh.refresh_silver_after_artist_changes(spark, odd_dir)
    assert_same_rows(got, duck_for(odd_dir), refresh.REFRESH_SILVER_AFTER_ARTIST_CHANGES_SQL)


def test_second_refresh_changes_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path)
    tracks, artists = (read_table(spark, small_dir, name) for name in ("tracks", "artists"))
    refine(tracks, artists, f"{root}/silver")
    latest = apply_artist_changes(spark, small_dir, f"{root}/artists")
    assert refresh.refresh_artists(f"{root}/silver", artists, latest)
    first = bag(read_layer(spark, f"{root}/silver"))
    again = apply_artist_changes(spark, small_dir, f"{root}/artists")
    assert not refresh.refresh_artists(f"{root}/silver", latest, again)
    assert bag(read_layer(spark, f"{root}/silver")) == first


def test_mart_changes_count_rows_both_ways(spark, odd_dir, tmp_path):
    days = dt.date(2026, 9, 20), dt.date(2026, 11, 3)
    forth = {r["mart"]: tuple(r)[1:] for r in refresh.mart_run_diff(spark, odd_dir, *days, str(tmp_path / "a")).collect()}
    back = {r["mart"]: tuple(r)[1:] for r in refresh.mart_run_diff(spark, odd_dir, *days[::-1], str(tmp_path / "b")).collect()}
    assert len(forth) == 4
    for mart, (before, after, added, removed) in forth.items():
        assert before - removed + added == after and back[mart] == (after, before, removed, added)
        old, new = (bag(spark.read.parquet(str(tmp_path / "a" / run / mart))) for run in ("before", "after"))
        stored = spark.read.parquet(str(tmp_path / "a" / "changes" / mart))
        assert bag(stored.where("added").drop("added")) == new - old and (new - old).total() == added
        assert bag(stored.where("NOT added").drop("added")) == old - new and (old - new).total() == removed


def test_repeated_rows_differ_by_their_number(spark):
    before = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x")], "a int, b string")
    after = spark.createDataFrame([(None, 1), ("x", 2), ("x", 2)], "b string, a int")
    assert bag(row_changes(before, after)) == Counter({(None, 1, False): 2, ("x", 2, True): 1})


def test_two_publishes_take_their_rows_from_one_silver(spark, small_dir, monkeypatch):
    built = []

    def enrich(*args, **options):
        built.append(options)
        return silver_enrich(*args, **options)

    silver_enrich = refresh.enrich
    monkeypatch.setattr(refresh, "enrich", enrich)
    assert refresh.mart_run_diff(spark, small_dir).count() == 4
    assert len(built) == 1
