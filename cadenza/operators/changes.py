"""Applying the artist change feed.

Each change is an event ordered per artist by (changed_at, change_id); the
starting artist table contributes one event per id that sorts before every
change.  The end state of a field is the value of the latest event that
either set it (a non-NULL value from an insert, update or the starting row)
or wiped it (a delete).  The artist exists when its latest event is not a
delete.  Both are maxima over structs led by the event order, so the state
is one aggregation: redelivered copies change nothing, late captures land
where their commit time puts them, partial results merge in any order, and
the same aggregate drives the streaming version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.snapshots import read_snapshot, write_snapshot

FIELDS = ("name", "followers", "popularity", "genres")


def starting_rows(artists: DataFrame) -> DataFrame:
    """One row per artist id: greatest followers, then greatest popularity (NULL lowest)."""
    best = artists.groupBy("id").agg(
        F.max(F.struct(F.col("followers").cast("double").alias("followers"),
                       F.col("popularity").cast("int").alias("popularity"), "name", "genres")).alias("b")
    )
    return best.select("id", "b.name", "b.followers", "b.popularity", "b.genres")


def event_key(phase: int, changed_at: Column, change_id: Column) -> Column:
    return F.struct(F.lit(phase).alias("phase"), changed_at.alias("changed_at"), change_id.alias("change_id"))


def starting_events(artists: DataFrame) -> DataFrame:
    """The starting table as events that precede every change."""
    start = starting_rows(artists)
    return start.select(
        F.col("id").alias("artist_id"),
        F.lit("S").alias("op"),
        event_key(0, F.lit(None).cast("timestamp"), F.lit(None).cast("bigint")).alias("key"),
        *FIELDS,
    )


def change_events(changes: DataFrame) -> DataFrame:
    """Change rows as ordered events."""
    return changes.select(
        "artist_id",
        "op",
        event_key(1, F.col("changed_at"), F.col("change_id")).alias("key"),
        F.col("name"),
        F.col("followers").cast("double").alias("followers"),
        F.col("popularity").cast("int").alias("popularity"),
        F.col("genres"),
    )


def state_columns() -> list[Column]:
    """Aggregates giving each artist's mergeable state: last event and each field's last setter."""
    is_delete = F.col("op") == "D"
    cols = [F.max(F.struct("key", "op")).alias("last_event")]
    for f in FIELDS:
        cols.append(F.max(F.when(is_delete | F.col(f).isNotNull(), F.struct("key", F.col(f).alias("value")))).alias(f"{f}_state"))
    return cols


def merge_columns() -> list[Column]:
    """Aggregates merging states made by :func:`state_columns` (the same maxima)."""
    return [F.max("last_event").alias("last_event")] + [F.max(f"{f}_state").alias(f"{f}_state") for f in FIELDS]


def artist_state(events: DataFrame) -> DataFrame:
    """Per-artist mergeable state from events."""
    return events.groupBy("artist_id").agg(*state_columns())


def present_artists(state: DataFrame) -> DataFrame:
    """Artists whose latest event is not a delete, with their field values."""
    return state.where(F.col("last_event.op") != "D").select(
        F.col("artist_id").alias("id"), *[F.col(f"{f}_state.value").alias(f) for f in FIELDS]
    )


def apply_changes(artists: DataFrame, changes: DataFrame) -> DataFrame:
    """The artist table after applying every change in commit-time order."""
    events = starting_events(artists).unionByName(change_events(changes))
    return present_artists(artist_state(events))


def merge_into_table(changes: DataFrame, root: str, artists: DataFrame | None = None, number: int | None = None) -> DataFrame:
    """Merge ``changes`` into the artist table stored in ``root`` and return the artists present afterwards.

    The table holds every artist's state, deleted ones too, so changes that
    were captured late still take their place, and redelivered ones alter
    nothing.  The first merge starts from ``artists``.  The new state replaces
    the old one in one step; ``number`` makes a repeated merge replace its own.
    """
    spark = changes.sparkSession
    states = [artist_state(change_events(changes))]
    stored_state = read_snapshot(spark, root, below=number)
    if stored_state is not None:
        states.append(stored_state)
    elif artists is not None:
        states.append(artist_state(starting_events(artists)))
    merged = reduce(DataFrame.unionByName, states).groupBy("artist_id").agg(*merge_columns())
    return present_artists(write_snapshot(merged, root, number))


def history(artists: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity intervals of every artist version (starting rows and each applied insert or update).

    Each version's field values are the latest setter-or-delete of that
    field at or before it, and ``valid_to`` is the time of the artist's next
    event.  Both are computed per (artist, UTC day of the change) with
    windows, plus a carry from the artist's earlier days taken from one
    summary row per (artist, day).  An artist with a huge change history is
    thus spread over one task per day instead of one task in all.
    """
    events = starting_events(artists).unionByName(change_events(changes.dropDuplicates(["change_id"])))
    events = events.withColumn(
        "bucket", F.coalesce(F.unix_date(F.to_date(F.col("key.changed_at"))), F.lit(-(2**31)))
    )
    is_delete = F.col("op") == "D"
    for f in FIELDS:
        events = events.withColumn(f"{f}_set", F.when(is_delete | F.col(f).isNotNull(), F.struct("key", F.col(f).alias("value"))))

    in_bucket = Window.partitionBy("artist_id", "bucket").orderBy("key")
    running = in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    events = events.select(
        "*",
        *[F.max(f"{f}_set").over(running).alias(f"{f}_run") for f in FIELDS],
        F.lead("key.changed_at").over(in_bucket).alias("__next_in_bucket"),
    )

    summary = events.groupBy("artist_id", "bucket").agg(
        *[F.max(f"{f}_set").alias(f"{f}_sum") for f in FIELDS],
        F.min("key").alias("__first_key"),
    )
    by_bucket = Window.partitionBy("artist_id").orderBy("bucket")
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "artist_id",
        "bucket",
        *[F.max(f"{f}_sum").over(earlier).alias(f"{f}_carry") for f in FIELDS],
        F.lead("__first_key.changed_at").over(by_bucket).alias("__next_bucket_start"),
    )
    joined = events.join(carry, ["artist_id", "bucket"])
    versions = joined.select(
        "artist_id",
        "op",
        F.col("key.change_id").alias("change_id"),
        F.col("key.changed_at").alias("valid_from"),
        F.coalesce("__next_in_bucket", "__next_bucket_start").alias("valid_to"),
        *[F.greatest(f"{f}_run", f"{f}_carry")["value"].alias(f) for f in FIELDS],
    )
    return versions.where(F.col("op") != "D").select(
        "artist_id", "change_id", "valid_from", "valid_to", *FIELDS, F.col("valid_to").isNull().alias("is_current")
    )


def as_of(facts: DataFrame, versions: DataFrame, time: str = "exported_at") -> DataFrame:
    """``facts`` (``artist_id``, ``time``) with the artist version of that moment as struct ``version``, NULL if there is none.

    ``versions`` are those of :func:`history`.  A version holds from
    ``valid_from`` (NULL: always before) up to, not including, ``valid_to``.
    Facts and versions meet per artist and UTC day, next to the last version
    of all earlier days, which one row per artist and day carries over.  So a
    long-lived version is not copied to each of its days, and a heavily
    credited artist is spread over as many tasks as there are days.
    """
    def day(c: str) -> Column:
        return F.floor(F.unix_micros(c) / F.lit(86_400_000_000))

    fields = F.struct("valid_from", "change_id", "valid_to", *FIELDS)
    starts = versions.select("artist_id", F.coalesce(day("valid_from"), F.lit(-(2**31))).alias("__day"), fields.alias("__start"))
    facts = facts.withColumn("__day", day(time))
    days = starts.groupBy("artist_id", "__day").agg(F.max("__start").alias("__last"))
    wanted = facts.where(F.col("__day").isNotNull()).select("artist_id", "__day").distinct()
    earlier = Window.partitionBy("artist_id").orderBy("__day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.join(wanted.withColumn("__wanted", F.lit(True)), ["artist_id", "__day"], "full")
    days = days.select("artist_id", "__day", "__wanted", F.max("__last").over(earlier).alias("__start")).where("__wanted AND __start IS NOT NULL")

    events = days.select("artist_id", "__day", "__start").unionByName(starts.join(wanted, ["artist_id", "__day"], "left_semi"))
    events = events.withColumns({"__at": F.col("__start.valid_from"), "__fact": F.lit(None).cast(facts.drop("__day").schema)})
    rows = facts.select("artist_id", "__day", F.lit(None).cast(starts.schema["__start"].dataType).alias("__start"), F.col(time).alias("__at"), F.struct(*facts.drop("__day").columns).alias("__fact"))
    # At the same moment the version comes first: a change at the time of the fact counts.
    until = Window.partitionBy("artist_id", "__day").orderBy("__at", F.col("__fact").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    joined = rows.unionByName(events).withColumn("version", F.max("__start").over(until)).where("__fact IS NOT NULL")
    holds = F.col("__at").isNotNull() & (F.col("version.valid_to").isNull() | (F.col("__at") < F.col("version.valid_to")))
    return joined.select("__fact.*", F.when(holds, F.col("version")).alias("version"))


def follower_growth(changes: DataFrame) -> DataFrame:
    """First and last supplied follower figures per artist, with the change between them."""
    rows = changes.where(F.col("followers").isNotNull())
    key = F.struct("changed_at", "change_id")
    out = rows.groupBy("artist_id").agg(
        F.min_by(F.col("followers").cast("double"), key).alias("first_followers"),
        F.max_by(F.col("followers").cast("double"), key).alias("last_followers"),
        F.countDistinct("change_id").alias("nb_updates"),
        F.min("changed_at").alias("first_at"),
        F.max("changed_at").alias("last_at"),
    )
    return out.where(F.col("nb_updates") >= 2).select(
        "artist_id",
        "first_followers",
        "last_followers",
        (F.col("last_followers") - F.col("first_followers")).alias("growth"),
        "nb_updates",
        "first_at",
        "last_at",
    )
