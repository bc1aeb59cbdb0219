"""Name matching, genre pairs and approximate summaries against brute force and their bounds."""

import re
import unicodedata
from collections import defaultdict

from cadenza.operators import credits
from cadenza.operators.credits import quoted_items
from cadenza.operators.quality import valid_rows
from cadenza.operators.similarity import similar_artists
from cadenza.plans import approx
from cadenza.sources.tables import read_table


def _norm(s):
    return " ".join(unicodedata.normalize("NFKC", s).casefold().split())


def test_approx_distinct_artists_within_bound(spark, sf_dir, duck):
    from cadenza.plans.marts import SILVER_CTE

    exact = dict(duck.execute(f"WITH {SILVER_CTE} SELECT decade, count(DISTINCT nullif(artist_id, '')) FROM silver WHERE decade IS NOT NULL GROUP BY 1").fetchall())
    rows = dict(duck.execute(f"WITH {SILVER_CTE} SELECT decade, count(*) FROM silver WHERE decade IS NOT NULL GROUP BY 1").fetchall())
    for r in approx.approx_distinct_artists_by_decade(spark, sf_dir).collect():
        assert r["nb_rows"] == rows[r["decade"]]
        assert abs(r["approx_artists"] - exact[r["decade"]]) <= 0.05 * exact[r["decade"]]


def test_approx_quantiles_within_rank_bound(spark, sf_dir, duck):
    from cadenza.plans.marts import SILVER_CTE

    values = defaultdict(list)
    for d, p in duck.execute(f"WITH {SILVER_CTE} SELECT decade, popularity FROM silver WHERE decade IS NOT NULL").fetchall():
        values[d].append(p)
    for r in approx.approx_popularity_quantiles(spark, sf_dir).collect():
        vs = values[r["decade"]]
        n = len(vs)
        assert r["n"] == n
        for q in (25, 50, 75, 90):
            v = r[f"q{q}"]
            assert v in vs
            assert sum(x < v for x in vs) <= q / 100 * n + 0.01 * n
            assert sum(x <= v for x in vs) >= q / 100 * n - 0.01 * n


def test_heavy_hitters_within_bound(spark, sf_dir, duck):
    from cadenza.plans.marts import SILVER_CTE

    counts = dict(duck.execute(f"WITH {SILVER_CTE} SELECT genre, count(*) FROM genre_rows GROUP BY 1").fetchall())
    total = sum(counts.values())
    got = {r["genre"]: r for r in approx.approx_genre_heavy_hitters(spark, sf_dir).collect()}
    for g, c in counts.items():
        if c >= 0.01 * total:
            assert g in got
        if c < 0.005 * total:
            assert g not in got
    for g, r in got.items():
        assert r["total"] == total and abs(r["est_count"] - counts[g]) <= 0.005 * total


def test_approx_ids_per_day_within_bound(spark, sf_dir, duck):
    exact = dict(duck.execute("SELECT make_date(year, month, day), count(DISTINCT id) FROM tracks GROUP BY 1").fetchall())
    for r in approx.approx_distinct_ids_per_day(spark, sf_dir).collect():
        e = exact[r["delivery_date"]]
        assert abs(r["approx_ids"] - e) <= (2 if e < 40 else 0.05 * e)


def test_similar_artists_are_exact_where_many_share_a_genre(spark):
    # Made-up genres: all artists have g0, so all their sets meet in it.
    genres = {f"a{i:03}": {"g0", f"g{i % 7}", f"g{i % 11 + 5}", f"g{i % 5 + 14}"} - {None if i % 3 else "g0"} for i in range(240)}
    tokens = spark.createDataFrame([(i, g) for i, own in genres.items() for g in own], "id string, genre string")
    found = defaultdict(list)
    for r in similar_artists(tokens).orderBy("artist_id", "position").collect():
        found[r["artist_id"]].append((-r["similarity"], r["similar_id"]))
    for a, own in genres.items():
        true = sorted((-len(own & g) / len(own | g), b) for b, g in genres.items() if b != a and 2 * len(own & g) >= len(own | g))
        assert found[a] == true[:10]


def test_quoted_lists_are_read_or_refused(spark):
    texts = ["['a', \"b's, c\"]", "[]", "['']", "['a','b']", "['a' , 'b']", "'a'", "[x]", "['a', x]", "['a'", None, "['x', 'y']", "['a']\n"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(quoted_items("t")).collect()]
    assert got == [["a", "b's, c"], [], [""], None, None, None, None, None, None, None, ["x", "y"], None]


def test_tracks_are_counted_before_artists_of_one_name_meet(spark, monkeypatch):
    # Made-up credits: u1 is unknown, and credited under two names that k0 has both.
    sizes = {}

    def stored(df, purpose):
        kept = store(df, purpose)
        sizes[purpose] = kept.count()
        return kept

    store = credits.stored
    monkeypatch.setattr(credits, "stored", stored)
    rows = [(f"t{i}", "['Same Name']", "['u1']") for i in range(50)] + [("t0", "['Other']", "['u1']"), ("t99", "['Other']", "['u1']")]
    known = [(f"k{i}", "same  name") for i in range(20)] + [("k0", "OTHER")]
    tracks = spark.createDataFrame(rows, "id string, artists string, id_artists string")
    found = credits.candidates_by_name(tracks, spark.createDataFrame(known, "id string, name string"))
    assert {tuple(r) for r in found.collect()} == {("u1", f"k{i}", 50) for i in range(1, 20)} | {("u1", "k0", 51)}
    assert sizes["name-matches"] == 21
