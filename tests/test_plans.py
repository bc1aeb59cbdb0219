"""Physical plans: skew paths give the same rows, and plans keep the shapes that scale."""

import contextlib
import datetime as dt
import io

from pyspark.sql import Window
from pyspark.sql import functions as F

from cadenza.operators.credits import artist_lookup, attach_artists, track_credits, unmatched_credits
from cadenza.operators.joins import hot_keys, lookup_join
from cadenza.operators.quality import valid_rows
from cadenza.operators.ranking import rank_within
from cadenza.plans import artists, marts, recommend, silver, versions
from cadenza.sources.tables import read_table


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def bag(df):
    from collections import Counter

    return Counter(tuple(r) for r in df.collect())


def _credits(spark, sf_dir):
    return track_credits(valid_rows(read_table(spark, sf_dir, "tracks")))


def test_hot_keys_find_the_heavily_credited_artist(spark, sf_dir):
    hot = hot_keys(_credits(spark, sf_dir), "artist_id", share=0.02, fraction=1.0)
    assert 1 <= len(hot) <= 50


def test_salted_join_equals_plain_join(spark, sf_dir):
    credits = _credits(spark, sf_dir)
    artists = read_table(spark, sf_dir, "artists")
    salted = attach_artists(credits, artists, broadcast_max_rows=0, hot_share=0.01, sample_fraction=1.0, salts=7)
    assert "__salt" not in salted.columns
    plain = credits.join(artist_lookup(artists), "artist_id", "left")
    assert bag(salted.select(*plain.columns)) == bag(plain)


def test_salted_anti_and_semi_joins(spark, sf_dir):
    credits = _credits(spark, sf_dir)
    artists = read_table(spark, sf_dir, "artists")
    options = dict(broadcast_max_rows=0, hot_share=0.01, sample_fraction=1.0, salts=5)
    assert bag(unmatched_credits(credits, artists, **options)) == bag(unmatched_credits(credits, artists))
    ids = artist_lookup(artists).select("artist_id").distinct()
    semi = lookup_join(credits, ids, "artist_id", "left_semi", **options)
    assert bag(semi) == bag(credits.join(ids, "artist_id", "left_semi"))


def test_histogram_rank_equals_window_rank(spark, sf_dir):
    rows = silver.credit_rows(read_table(spark, sf_dir, "tracks"), read_table(spark, sf_dir, "artists"))
    rows = rows.select("id", "artist_id", "decade", "popularity")
    by_window = F.rank().over(Window.partitionBy("decade").orderBy(F.desc("popularity"))).cast("int")
    assert bag(rank_within(rows, "decade", "popularity", "r")) == bag(rows.withColumn("r", by_window))


def test_silver_plan_has_no_python_and_no_cartesian(spark, sf_dir):
    plan = plan_of(silver.silver_rows(spark, sf_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan
    assert "BroadcastHashJoin" in plan


def test_scan_prunes_columns_and_pushes_filters(spark, sf_dir):
    text = plan_of(silver.silver_rows(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(id), IsNotNull(name)]" in text
    scan = [line for line in plan_of(marts.dm_audio_by_decade(spark, sf_dir)).splitlines() if "ReadSchema" in line]
    assert scan and all("explicit" not in line for line in scan)


def test_top_k_runs_without_a_global_sort(spark, sf_dir):
    assert "TakeOrderedAndProject" in plan_of(marts.dm_top_tracks(spark, sf_dir))


def test_top_per_decade_limits_before_the_shuffle(spark, sf_dir):
    assert "WindowGroupLimit" in plan_of(versions.top_tracks_per_decade(spark, sf_dir))


def test_dated_read_prunes_partitions(spark, sf_dir, tmp_path):
    from cadenza.sources.layers import read_layer, stamp_date, write_layer

    root = str(tmp_path / "layer")
    base = read_table(spark, sf_dir, "artists").limit(20)
    write_layer(stamp_date(base, dt.date(2024, 1, 1)), root)
    write_layer(stamp_date(base, dt.date(2024, 1, 2)), root)
    df = read_layer(spark, root, dt.date(2024, 1, 2))
    assert "PartitionFilters: [isnotnull(year" in plan_of(df)
    assert df.count() == 20
    assert read_layer(spark, root).where(F.col("day") == 1).count() == 20


def test_histogram_from_artist_copies_equals_counted_histogram(spark, odd_dir):
    tracks = read_table(spark, odd_dir, "tracks")
    artists = read_table(spark, odd_dir, "artists")
    rows = silver.credit_rows(tracks, artists)
    counted = rows.groupBy("decade", "popularity").agg(F.count(F.lit(1)).alias("__n"))
    assert bag(silver.rank_histogram(tracks, artists)) == bag(counted)


def test_lookup_join_broadcasts_within_the_bound_and_salts_beyond(spark, sf_dir):
    credits = _credits(spark, sf_dir)
    artists = read_table(spark, sf_dir, "artists")
    small = plan_of(attach_artists(credits, artists))
    assert "BroadcastHashJoin" in small and "__salt" not in small
    large = plan_of(attach_artists(credits, artists, broadcast_max_rows=0, hot_share=0.01, sample_fraction=1.0))
    assert "__salt" in large


def _tracks_given_to(monkeypatch, module, step, job) -> str:
    """The plan of the tracks that ``job`` gives to its ``step``."""
    plans = []

    def stop(tracks, *rest):
        plans.append(plan_of(tracks))
        raise InterruptedError

    monkeypatch.setattr(module, step, stop)
    with contextlib.suppress(InterruptedError):
        job()
    return plans[0]


def test_search_index_reads_current_tracks_once_worked_out(spark, small_dir, monkeypatch):
    plan = _tracks_given_to(monkeypatch, recommend, "search_index", lambda: recommend.track_search_index(spark, small_dir))
    assert "Aggregate" not in plan and "Exchange" not in plan


def test_artist_pages_read_current_tracks_once_worked_out(spark, small_dir, monkeypatch):
    plan = _tracks_given_to(monkeypatch, artists.artist_ops, "artist_pages", lambda: artists.artist_pages(spark, small_dir))
    assert "Aggregate" not in plan and "Exchange" not in plan
