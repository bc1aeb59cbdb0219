"""Artist records and pages, delivery drift, weekly genre ranks and the search index against brute force."""

import datetime as dt
import math
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from cadenza.operators import drift
from cadenza.operators.search import find_word
from cadenza.plans import artists, marts, quality, recommend
from cadenza.plans.changes import apply_artist_changes
from cadenza.plans.versions import current_valid
from cadenza.sources.tables import read_table
from tests.conftest import assert_same_rows, duck_for


def items(text):
    return [x for x in re.sub(r"[\[\]']", "", text or "").split(", ") if x]


@pytest.fixture(scope="module")
def current(spark, untied_dir):
    columns = ("id", "name", "popularity", "id_artists", "release_year")
    return current_valid(read_table(spark, untied_dir, "tracks"), columns).collect()


def test_artist_track_record(spark, untied_dir):
    got = artists.artist_track_record(spark, untied_dir)
    assert_same_rows(got, duck_for(untied_dir), artists.ARTIST_TRACK_RECORD_SQL)


def test_artist_pages(spark, untied_dir, current):
    latest = {r["id"]: r for r in apply_artist_changes(spark, untied_dir).collect()}
    tracks, shared = defaultdict(list), defaultdict(Counter)
    for r in current:
        known = sorted(set(items(r["id_artists"])) & latest.keys())
        for a in known:
            tracks[a].append((-r["popularity"], r["id"]))
            shared[a].update(b for b in known if b != a)
    got = {r["artist_id"]: r for r in artists.artist_pages(spark, untied_dir).collect()}
    assert got.keys() == tracks.keys()
    for a, r in got.items():
        profile = latest[a]
        assert (r["name"], r["followers"], r["popularity"]) == (profile["name"], profile["followers"], profile["popularity"])
        assert r["genres"] == sorted(set(items(profile["genres"]))) and r["nb_tracks"] == len(tracks[a])
        assert math.isclose(r["avg_popularity"], -sum(p for p, _ in tracks[a]) / len(tracks[a]), abs_tol=1e-9)
        assert r["best_tracks"] == [i for _, i in sorted(tracks[a])[:5]]
        assert r["collaborators"] == [b for b, _ in sorted(shared[a].items(), key=lambda x: (-x[1], x[0]))[:5]]


@pytest.mark.parametrize("range_values", [30, 5_000])
def test_delivery_drift(spark, odd_dir, monkeypatch, range_values):
    monkeypatch.setattr(drift, "RANGE_VALUES", range_values)
    found = {(r[0], r[1]): tuple(r)[2:] for r in quality.delivery_drift(spark, odd_dir).collect()}
    rows = quality.cast_tracks_typed(spark, odd_dir).toPandas()
    days = [dt.date(*d) for d in zip(rows["year"], rows["month"], rows["day"])]
    assert len(found) == 5 * len(set(days))
    for measure in ("popularity", "duration_ms", "danceability", "energy", "tempo"):
        values = rows[measure].to_numpy(dtype=float)
        for day in set(days):
            own = np.array([d == day for d in days])
            before = np.array([d < day for d in days])
            a, b = (np.sort(values[m & ~np.isnan(values)]) for m in (own, before))
            shift = None
            if len(a) and len(b):
                x = np.r_[a, b]
                shift = np.abs(np.searchsorted(a, x, "right") / len(a) - np.searchsorted(b, x, "right") / len(b)).max()
            n, missing, earlier, got = found[(day, measure)]
            assert (n, missing, earlier) == (len(a), own.sum() - len(a), len(b))
            assert got is None if shift is None else math.isclose(got, shift, abs_tol=1e-12)


def test_genre_ranking_by_week(spark, untied_dir):
    found = marts.genre_ranking_by_week(spark, untied_dir, 20).collect()
    tracks = read_table(spark, untied_dir, "tracks")
    genres = defaultdict(set)
    for r in read_table(spark, untied_dir, "artists").collect():
        genres[r["id"]].update(items(r["genres"]))
    days = [dt.date(r[0], r[1], r[2]) for r in tracks.select("year", "month", "day").distinct().collect()]
    monday, last, want, before = min(days) - dt.timedelta(min(days).weekday()), max(days), {}, {}
    weeks = [monday + dt.timedelta(7 * k) for k in range((last - monday).days // 7 + 1)]
    for week in weeks[:2] + weeks[-2:]:
        end = week + dt.timedelta(6)
        standing = current_valid(tracks.where(f"make_date(year, month, day) <= DATE'{end}'"), ("id", "popularity", "id_artists"))
        held = defaultdict(list)
        for r in standing.collect():
            for g in set().union(*(genres[a] for a in items(r["id_artists"]) if a in genres)):
                held[g].append(r["popularity"])
        means = {g: (Decimal(sum(p)) / len(p)).quantize(Decimal("0.01"), ROUND_HALF_UP) for g, p in held.items() if len(p) >= 20}
        order = {g: k for k, g in enumerate(sorted(means, key=lambda g: (-means[g], g)), 1)}
        if week != weeks[-2]:
            want |= {(week, g): (len(held[g]), float(means[g]), k, before.get(g)) for g, k in order.items()}
        before = order
    got = {(r[0], r[1]): tuple(r)[2:] for r in found}
    assert len(got) == len(found) and {w for w, _ in got} <= set(weeks)
    assert {k: v for k, v in got.items() if k[0] in (*weeks[:2], weeks[-1])} == want


def test_search_index(spark, untied_dir, current, tmp_path):
    def words(text):
        folded = unicodedata.normalize("NFKC", text or "").casefold()
        return set("".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in folded).split())

    names = defaultdict(set)
    for r in read_table(spark, untied_dir, "artists").collect():
        names[r["id"]] |= words(r["name"])
    want = defaultdict(list)
    for r in current:
        title, credited = words(r["name"]), set().union(*(names[a] for a in items(r["id_artists"]) if a in names))
        for w in title | credited:
            want[w].append((-r["popularity"], r["id"], w in title, w in credited))
    want = {(w, k, i, t, a) for w, rows in want.items() for k, (_, i, t, a) in enumerate(sorted(rows), 1)}
    root = str(tmp_path / "index")
    got = recommend.track_search_index(spark, untied_dir, root).select("word", "position", "id", "in_title", "in_artist").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want
    word = Counter(w for w, *_ in want).most_common(1)[0][0]
    assert {tuple(r) for r in find_word(spark, root, word).collect()} == {x for x in want if x[0] == word}
