"""Artist change feed: end state, history and follower growth."""

from pyspark.sql import functions as F

from cadenza.operators import changes as change_ops
from cadenza.plans import changes
from tests.conftest import assert_same_rows, duck_for


def test_apply_matches_duckdb_sql(spark, sf_dir, duck):
    assert_same_rows(changes.apply_artist_changes(spark, sf_dir), duck, changes.APPLY_ARTIST_CHANGES_SQL)


def test_follower_growth_matches_duckdb_sql(spark, sf_dir, duck):
    assert_same_rows(changes.artist_follower_growth(spark, sf_dir), duck, changes.ARTIST_FOLLOWER_GROWTH_SQL)


def test_current_history_equals_applied_state(spark, sf_dir):
    hist = changes.artist_history_scd2(spark, sf_dir)
    current = hist.where("is_current").select("artist_id", "name", "followers", "popularity", "genres")
    applied = changes.apply_artist_changes(spark, sf_dir)
    assert sorted(map(tuple, current.collect()), key=str) == sorted(map(tuple, applied.collect()), key=str)


def test_redelivered_and_reordered_changes_do_not_matter(spark, sf_dir):
    from cadenza.operators.changes import apply_changes
    from cadenza.sources.tables import read_table

    artists = read_table(spark, sf_dir, "artists")
    feed = read_table(spark, sf_dir, "artist_changes")
    doubled = feed.unionByName(feed).repartition(5)
    a = apply_changes(artists, feed).collect()
    b = apply_changes(artists, doubled).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_small_feed_by_hand(spark):
    import datetime as dt

    t = dt.datetime
    # Made-up artists and changes for the test.
    artists = spark.createDataFrame(
        [("a1", 10.0, "['pop']", "Alpha", 50), ("a1", 5.0, "['old']", "Alpha old", 40), ("a2", 1.0, None, "Beta", 1)],
        "id string, followers double, genres string, name string, popularity int",
    )
    feed = spark.createDataFrame(
        [
            (1, "a1", "U", t(2026, 9, 2), None, 20.0, None, None),
            (2, "a1", "D", t(2026, 9, 3), None, None, None, None),
            (3, "a1", "U", t(2026, 9, 4), "Alpha again", None, None, None),
            (5, "a2", "U", t(2026, 9, 1), "Beta late", None, None, None),  # captured late, committed early
            (4, "a2", "U", t(2026, 9, 5), None, 9.0, 7, None),
            (6, "a3", "I", t(2026, 9, 6), "Gamma", None, None, "['x']"),
            (7, "a3", "D", t(2026, 9, 7), None, None, None, None),
        ],
        "change_id long, artist_id string, op string, changed_at timestamp, name string, followers double, "
        "popularity int, genres string",
    )
    from cadenza.operators.changes import apply_changes

    got = {r["id"]: tuple(r)[1:] for r in apply_changes(artists, feed).collect()}
    assert got == {"a1": ("Alpha again", None, None, None), "a2": ("Beta late", 9.0, 7, None)}


def test_history_matches_a_sequential_fold(spark, sf_dir, duck):
    from collections import defaultdict

    start = {}
    for r in duck.execute(
        "SELECT id, name, followers, popularity, genres FROM artists ORDER BY id, followers DESC NULLS LAST, "
        "popularity DESC NULLS LAST, name DESC NULLS LAST, genres DESC NULLS LAST"
    ).fetchall():
        start.setdefault(r[0], r[1:])
    feed = defaultdict(list)
    for r in duck.execute(
        "SELECT DISTINCT change_id, artist_id, op, changed_at, name, followers, popularity, genres FROM artist_changes"
    ).fetchall():
        feed[r[1]].append(r)
    want = {}
    for artist in set(start) | set(feed):
        events = []
        if artist in start:
            events.append((None, None, "S", start[artist]))
        for c in sorted(feed[artist], key=lambda c: (c[3], c[0])):
            events.append((c[0], c[3], c[2], c[4:]))
        state = None
        rows = []
        for i, (cid, at, op, values) in enumerate(events):
            if op == "D":
                state = None
            else:
                state = list(state or (None, None, None, None))
                for k, v in enumerate(values):
                    if v is not None:
                        state[k] = v
            nxt = events[i + 1][1] if i + 1 < len(events) else None
            if op != "D":
                rows.append((artist, cid, at, nxt, *state))
        for r in rows:
            want[(r[0], r[1])] = r
    got = {}
    for r in changes.artist_history_scd2(spark, sf_dir).collect():
        got[(r["artist_id"], r["change_id"])] = tuple(r)[:8]

    def norm(t):
        return tuple(x.replace(tzinfo=None) if hasattr(x, "tzinfo") and x is not None and x.tzinfo else x for x in t)

    assert {k: norm(v) for k, v in got.items()} == {k: norm(v) for k, v in want.items()}


def test_credits_as_of_export(spark, odd_dir):
    got = changes.credits_as_of_export(spark, odd_dir)
    assert_same_rows(got, duck_for(odd_dir), changes.CREDITS_AS_OF_EXPORT_SQL)


def test_facts_see_changes_up_to_their_moment(spark):
    # An artist made up for the test: changed twice at 2, deleted at 4, back at 6.
    day = "2026-09-0{} 00:00:00".format
    start = spark.createDataFrame([("a", "first", 1.0, 1, None)], "id string, name string, followers double, popularity int, genres string")
    feed = [(1, 2, "U", "gone at once"), (2, 2, "U", "second"), (3, 4, "D", None), (4, 6, "I", "third")]
    feed = spark.createDataFrame(
        [(i, "a", op, day(at), name, None, None, None) for i, at, op, name in feed],
        "change_id bigint, artist_id string, op string, changed_at string, name string, followers double, popularity int, genres string",
    ).withColumn("changed_at", F.col("changed_at").cast("timestamp"))
    facts = spark.createDataFrame([("a", day(k)) for k in range(1, 8)] + [("a", None), ("b", day(3))], "artist_id string, at string")
    facts = facts.withColumn("at", F.col("at").cast("timestamp"))
    found = change_ops.as_of(facts, change_ops.history(start, feed), "at").select("artist_id", F.day("at").alias("at"), "version.name").collect()
    names = {(r[0], r[1]): r[2] for r in found}
    assert len(found) == 9 and names == {
        ("a", 1): "first", ("a", 2): "second", ("a", 3): "second", ("a", 4): None, ("a", 5): None, ("a", 6): "third", ("a", 7): "third",
        ("a", None): None, ("b", 3): None,
    }


def test_stored_artists_take_late_and_repeated_changes(spark, odd_dir, tmp_path):
    artists, feed = (changes.read_table(spark, odd_dir, t) for t in ("artists", "artist_changes"))
    root = str(tmp_path / "artists")
    want = sorted(map(tuple, change_ops.apply_changes(artists, feed).collect()), key=str)
    # The later half of the feed arrives first; each merge starts from the stored table.
    change_ops.merge_into_table(feed.where("change_id % 2 = 0"), root, artists)
    for _ in range(2):
        merged = change_ops.merge_into_table(feed, root)
        assert sorted(map(tuple, merged.collect()), key=str) == want
