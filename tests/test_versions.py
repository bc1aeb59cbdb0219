"""Version and delivery-history queries."""

import pytest

from cadenza.plans import versions
from tests.conftest import assert_same_rows, duck_for

CASES = [
    (versions.duplicate_track_versions, versions.DUPLICATE_TRACK_VERSIONS_SQL),
    (versions.new_tracks_per_day, versions.NEW_TRACKS_PER_DAY_SQL),
    (versions.late_rows_report, versions.LATE_ROWS_REPORT_SQL),
    (versions.out_of_order_versions, versions.OUT_OF_ORDER_VERSIONS_SQL),
    (versions.top_tracks_per_decade, versions.TOP_TRACKS_PER_DECADE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_duckdb_sql(spark, sf_dir, duck, query, sql):
    assert_same_rows(query(spark, sf_dir), duck, sql)


CURRENT_KEYS_SQL = """
SELECT id, exported_at, year, month, day FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, year DESC, month DESC,
                                 day DESC) AS rn FROM tracks WHERE id IS NOT NULL)
WHERE rn = 1
"""


def test_current_tracks_pick_the_greatest_version(spark, sf_dir, duck):
    got = versions.current_tracks(spark, sf_dir).select("id", "exported_at", "year", "month", "day")
    assert_same_rows(got, duck, CURRENT_KEYS_SQL)


def test_current_tracks_ignore_read_order(spark, sf_dir):
    from cadenza.operators.versions import latest_versions
    from cadenza.sources.tables import read_table

    tracks = read_table(spark, sf_dir, "tracks")
    shuffled = tracks.repartition(7).sortWithinPartitions("popularity")
    a = latest_versions(tracks).collect()
    b = latest_versions(shuffled).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_popularity_changes_delta(spark, sf_dir):
    rows = versions.track_popularity_changes(spark, sf_dir).collect()
    assert rows
    assert all(r["delta"] == r["last_popularity"] - r["first_popularity"] and r["nb_versions"] >= 2 for r in rows)


def test_new_ids_sum_to_distinct_ids(spark, sf_dir, duck):
    total = sum(r["nb_new_ids"] for r in versions.new_tracks_per_day(spark, sf_dir).collect())
    assert total == duck.execute("SELECT count(DISTINCT id) FROM tracks").fetchall()[0][0]


def test_current_valid_tracks_match_duckdb_sql(spark, sf_dir, duck):
    assert_same_rows(versions.current_valid_tracks(spark, sf_dir), duck, versions.CURRENT_VALID_TRACKS_SQL)


def test_current_tracks_match_duckdb_sql(spark, sf_dir, duck):
    assert_same_rows(versions.current_tracks(spark, sf_dir), duck, versions.CURRENT_TRACKS_SQL)


def test_merge_day_by_day_with_compaction(spark, sf_dir, tmp_path):
    from pyspark.sql import functions as F

    from cadenza.functions.dates import delivery_date
    from cadenza.sources.tables import read_table

    keys = ["id", "exported_at", "year", "month", "day"]
    root = str(tmp_path / "current")
    tracks = read_table(spark, sf_dir, "tracks").select(*versions.MERGE_COLUMNS).withColumn("__d", delivery_date())
    days = [r["__d"] for r in tracks.select("__d").distinct().orderBy("__d").collect()]
    for i, d in enumerate(days):
        versions.merge_delivery(spark, tracks.where(F.col("__d") == F.lit(d)).drop("__d"), root, d.isoformat())
        if i in (len(days) // 3, 2 * len(days) // 3):
            assert versions.compact_current(spark, root) == d.isoformat()
    assert not versions.merge_delivery(spark, tracks.where(F.col("__d") == F.lit(days[0])).drop("__d"), root, days[0].isoformat())
    got = versions.current_table(spark, root).select(*keys)
    from collections import Counter

    want = versions.current_tracks(spark, sf_dir).select(*keys)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))


def test_day_merged_after_a_compaction_is_kept(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from cadenza.plans import versions
    from cadenza.sources.tables import read_table

    tracks = read_table(spark, small_dir, "tracks").select(*versions.MERGE_COLUMNS).where("id IS NOT NULL")
    days = [tuple(r) for r in tracks.select("year", "month", "day").distinct().orderBy("year", "month", "day").limit(3).collect()]
    root = str(tmp_path / "current")

    def merge(y, m, d):
        rows = tracks.where((F.col("year") == y) & (F.col("month") == m) & (F.col("day") == d))
        assert versions.merge_delivery(spark, rows, root, f"{y}-{m:02d}-{d:02d}")
        return {r["id"] for r in rows.select("id").collect()}

    ids = merge(*days[0]) | merge(*days[2])
    versions.compact_current(spark, root)
    ids |= merge(*days[1])
    assert {r["id"] for r in versions.current_table(spark, root).select("id").collect()} == ids
    versions.compact_current(spark, root)
    assert {r["id"] for r in versions.current_table(spark, root).select("id").collect()} == ids


def test_tied_newest_versions_give_one_of_them(spark, odd_dir):
    tracks = versions.read_table(spark, odd_dir, "tracks")
    newest = {}
    for r in tracks.where("id IS NOT NULL").collect():
        key = (r["exported_at"] is not None, r["exported_at"], r["year"], r["month"], r["day"])
        newest.setdefault(r["id"], {}).setdefault(key, []).append(tuple(r))
    current = versions.current_tracks(spark, odd_dir).collect()
    assert len(current) == len(newest)
    for r in current:
        assert tuple(r) in newest[r["id"]][max(newest[r["id"]])]


@pytest.mark.parametrize("name", ["lost_tracks", "release_lag_by_decade"])
def test_lost_tracks_and_release_lags(spark, untied_dir, name):
    sql = getattr(versions, f"{name.upper()}_SQL")
    assert_same_rows(getattr(versions, name)(spark, untied_dir), duck_for(untied_dir), sql)


def test_a_merge_reads_only_its_own_delivery(spark, tmp_path, monkeypatch):
    # Made-up tracks for the test.
    rows = spark.range(300).selectExpr(
        "concat('t', id % 40) AS id", "'5' AS popularity", "'[]' AS id_artists", "'2001' AS release_date",
        "timestamp_seconds(id) AS exported_at", "2026 AS year", "9 AS month", "int(id % 3 + 1) AS day",
    )
    rows.write.parquet(str(tmp_path / "tracks.parquet"))
    merge, read = versions.merge_delivery, []

    def spy(session, day_rows, root, day):
        read.append((day, set(day_rows.inputFiles()), day_rows.count()))
        return merge(session, day_rows, root, day)

    monkeypatch.setattr(versions, "merge_delivery", spy)
    got = {r["id"]: r["exported_at"].timestamp() for r in versions.merge_delivery_into_current(spark, str(tmp_path)).collect()}
    assert [(day, n) for day, _, n in read] == [(f"2026-09-0{d}", 100) for d in (1, 2, 3)]
    assert not read[0][1] & read[1][1] and not read[1][1] & read[2][1]
    assert len(got) == 40 and sorted(got.values()) == list(range(260, 300))
