"""Marts, pages, chart data and silver summaries against DuckDB SQL."""

import pytest

from cadenza.operators.hierarchy import ancestors
from cadenza.plans import marts
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (marts.dm_audio_by_decade, marts.DM_AUDIO_BY_DECADE_SQL),
    (marts.dm_top_tracks, marts.DM_TOP_TRACKS_SQL),
    (marts.dm_genre_popularity, marts.DM_GENRE_POPULARITY_SQL),
    (marts.dm_top_artists, marts.DM_TOP_ARTISTS_SQL),
    (marts.decade_profile, marts.DECADE_PROFILE_SQL),
    (marts.genre_popularity_by_decade, marts.GENRE_POPULARITY_BY_DECADE_SQL),
    (marts.artist_decade_span, marts.ARTIST_DECADE_SPAN_SQL),
    (marts.page_audio_by_decade, marts.PAGE_AUDIO_BY_DECADE_SQL),
    (marts.page_top_tracks, marts.PAGE_TOP_TRACKS_SQL),
    (marts.page_genre_popularity, marts.PAGE_GENRE_POPULARITY_SQL),
    (marts.page_top_artists, marts.PAGE_TOP_ARTISTS_SQL),
    (marts.feature_trend, marts.FEATURE_TREND_SQL),
    (marts.genre_leaders, marts.GENRE_LEADERS_SQL),
    (marts.track_feature_points, marts.TRACK_FEATURE_POINTS_SQL),
    (marts.artist_leaders, marts.ARTIST_LEADERS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


def test_pages_concatenate_to_the_mart(spark, sf_dir):
    mart = marts.dm_genre_popularity(spark, sf_dir).collect()
    seen = []
    page = 1
    while True:
        rows = marts.page_genre_popularity(spark, sf_dir, page=page, size=37).orderBy("position").collect()
        if not rows:
            break
        assert all(r["total"] == len(mart) for r in rows)
        seen.extend(rows)
        page += 1
    assert [r["position"] for r in seen] == list(range(1, len(mart) + 1))
    assert sorted(tuple(r)[2:] for r in seen) == sorted(tuple(r) for r in mart)


@pytest.mark.parametrize("page,size", [(0, 10), (1, 0), (1, 101), (-1, 5)])
def test_pages_reject_bad_parameters(spark, sf_dir, page, size):
    with pytest.raises(ValueError):
        marts.page_top_artists(spark, sf_dir, page=page, size=size)


def test_rank_matches_window_rank(spark, sf_dir, duck):
    from cadenza.plans.silver import rank_in_decade

    assert_same_rows(rank_in_decade(spark, sf_dir), duck, marts.RANK_IN_DECADE_SQL)


def test_publish_marts_stores_each_mart(spark, sf_dir):
    out = {r["mart"]: r["nb_rows"] for r in marts.publish_marts(spark, sf_dir, database="test_marts").collect()}
    assert set(out) == set(marts.MART_BUILDERS)
    assert out["dm_audio_by_decade"] == marts.dm_audio_by_decade(spark, sf_dir).count()
    again = {r["mart"]: r["nb_rows"] for r in marts.publish_marts(spark, sf_dir, database="test_marts").collect()}
    assert again == out


def test_genre_share_matches_duckdb_sql(spark, sf_dir, duck):
    assert_same_rows(marts.genre_share_by_decade(spark, sf_dir), duck, marts.GENRE_SHARE_BY_DECADE_SQL)


def test_refine_writes_silver_equal_to_duckdb_sql(spark, sf_dir, duck, tmp_path):
    from cadenza.plans import silver

    got = silver.refine_tracks_enriched(spark, sf_dir, silver_root=str(tmp_path / "silver"))
    assert_same_rows(got, duck, silver.REFINE_TRACKS_ENRICHED_SQL)
    first = got.count()
    again = silver.refine_tracks_enriched(spark, sf_dir, silver_root=str(tmp_path / "silver"))
    assert again.count() == first


def test_followers_vs_popularity_matches_duckdb_sql(spark, sf_dir, duck):
    assert_same_rows(marts.followers_vs_popularity(spark, sf_dir), duck, marts.FOLLOWERS_VS_POPULARITY_SQL, rel=1e-7)


def test_refine_delivery_day_replaces_only_its_partition(spark, sf_dir, tmp_path):
    import datetime as dt

    from cadenza.plans import silver
    from cadenza.sources.layers import read_layer

    root = str(tmp_path / "silver_days")
    first = silver.refine_delivery_day(spark, sf_dir, dt.date(2026, 9, 1), silver_root=root).count()
    second = silver.refine_delivery_day(spark, sf_dir, dt.date(2026, 9, 2), silver_root=root).count()
    again = silver.refine_delivery_day(spark, sf_dir, dt.date(2026, 9, 1), silver_root=root).count()
    assert first > 0 and second > 0 and again == first
    per_day = {r["day"]: r["count"] for r in read_layer(spark, root).groupBy("day").count().collect()}
    assert per_day == {1: first, 2: second}
    assert silver.refine_delivery_day(spark, sf_dir, dt.date(2020, 1, 1), silver_root=root).count() == 0


def test_published_tables_hold_each_marts_rows(spark, sf_dir):
    from collections import Counter

    marts.publish_marts(spark, sf_dir, database="test_marts_rows")
    for name, query in [
        ("dm_audio_by_decade", marts.dm_audio_by_decade),
        ("dm_top_tracks", marts.dm_top_tracks),
        ("dm_genre_popularity", marts.dm_genre_popularity),
        ("dm_top_artists", marts.dm_top_artists),
    ]:
        stored = spark.table(f"test_marts_rows.{name}")
        assert Counter(map(tuple, stored.collect())) == Counter(map(tuple, query(spark, sf_dir).collect())), name


def test_genre_families(spark, odd_dir):
    got = marts.genre_family_popularity(spark, odd_dir)
    assert_same_rows(got, duck_for(odd_dir), marts.GENRE_FAMILY_POPULARITY_SQL)


def test_lineages_with_circles_and_several_parents_end(spark):
    links = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("d", "e"), ("d", "e"), ("x", "a"), ("e", None), ("f", "f")]
    names = spark.createDataFrame([("a",), ("a",), ("f",), ("g",)], "name string")
    found = ancestors(names, spark.createDataFrame(links, "name string, parent string")).collect()
    assert len(found) == 7 and {tuple(r) for r in found} == {*(("a", f) for f in "abcde"), ("f", "f"), ("g", "g")}
