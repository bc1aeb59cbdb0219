"""Current catalogue and delivery-history plans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import versions as version_ops
from cadenza.operators.joins import lookup_join
from cadenza.operators.quality import RULE_COLUMNS, valid_rows
from cadenza.operators.ranking import asc, desc, top_n_per_group
from cadenza.operators.typed import cast_tracks
from cadenza.plans.quality import VALID_TRACKS_CTE, lenient_double_sql, lenient_int_sql
from cadenza.sources.tables import read_table, stored

CURRENT_VALID_COLUMNS = (
    "id", "name", "popularity", "duration_ms", "danceability", "energy", "tempo", "id_artists",
    "release_date", "release_year", "decade",
)

# Remaining columns, greatest first, deciding between versions that tie on export time and delivery date.
LATEST_TIE_BREAK = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in ("name", "popularity", "duration_ms", "explicit", "artists", "id_artists", "release_date",
              "danceability", "energy", "key", "loudness", "mode", "valence", "tempo", "time_signature")
)

# Current valid tracks (newest version per id, kept if valid) as DuckDB common table expressions.
CURRENT_VALID_CTE = f"""
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY exported_at DESC NULLS LAST, year DESC, month DESC,
                                 day DESC, {LATEST_TIE_BREAK}) AS rn
    FROM tracks WHERE id IS NOT NULL)
  WHERE rn = 1),
current AS (
  SELECT id, {lenient_int_sql('popularity')} AS popularity, {lenient_int_sql('duration_ms', 'BIGINT')} AS duration_ms,
         {lenient_double_sql('danceability')} AS danceability, CAST(energy AS DOUBLE) AS energy,
         CAST(tempo AS DOUBLE) AS tempo,
         {lenient_int_sql('substring(release_date, 1, 4)')} - {lenient_int_sql('substring(release_date, 1, 4)')} % 10
           AS decade
  FROM latest
  WHERE name IS NOT NULL AND {lenient_int_sql('popularity')} BETWEEN 0 AND 100
    AND {lenient_int_sql('duration_ms', 'BIGINT')} > 0 AND length(release_date) >= 4)"""

CURRENT_TRACKS_SQL = f"""
WITH {CURRENT_VALID_CTE.strip()}
SELECT * EXCLUDE (rn) FROM latest
"""

CURRENT_VALID_TRACKS_SQL = f"""
WITH {CURRENT_VALID_CTE.strip()}
SELECT c.id, l.name, c.popularity, c.duration_ms, c.danceability, c.energy, c.tempo, l.id_artists, l.release_date,
       {lenient_int_sql('substring(l.release_date, 1, 4)')} AS release_year, c.decade
FROM current c JOIN latest l USING (id)
"""

DUPLICATE_TRACK_VERSIONS_SQL = """
WITH g AS (SELECT *, count(*) AS n FROM tracks WHERE id IS NOT NULL GROUP BY ALL)
SELECT id, sum(n)::BIGINT AS nb_rows, (sum(n) - count(*))::BIGINT AS nb_repeats,
       count(DISTINCT (year, month, day)) AS nb_deliveries,
       min(make_date(year, month, day)) AS first_delivery, max(make_date(year, month, day)) AS last_delivery,
       count(DISTINCT popularity) AS nb_popularity_values
FROM g GROUP BY id HAVING sum(n) >= 2
"""

NEW_TRACKS_PER_DAY_SQL = """
WITH firsts AS (SELECT id, min(make_date(year, month, day)) AS f FROM tracks WHERE id IS NOT NULL GROUP BY id),
pairs AS (SELECT DISTINCT id, make_date(year, month, day) AS d FROM tracks WHERE id IS NOT NULL)
SELECT r.d AS delivery_date, r.nb_rows,
       coalesce((SELECT count(*) FROM pairs p JOIN firsts f USING (id) WHERE p.d = r.d AND p.d = f.f), 0)
         AS nb_new_ids,
       coalesce((SELECT count(*) FROM pairs p JOIN firsts f USING (id) WHERE p.d = r.d AND p.d > f.f), 0)
         AS nb_redelivered_ids
FROM (SELECT make_date(year, month, day) AS d, count(*) AS nb_rows FROM tracks GROUP BY 1) r
"""

LATE_ROWS_REPORT_SQL = """
SELECT id, exported_at, make_date(year, month, day) AS delivery_date,
       floor((epoch_us(make_date(year, month, day)::TIMESTAMP) - epoch_us(exported_at)) / 3600000000)::BIGINT
         AS lag_hours
FROM tracks WHERE exported_at IS NOT NULL AND lag_hours > 72
"""

OUT_OF_ORDER_VERSIONS_SQL = """
WITH r AS (SELECT id, make_date(year, month, day) AS d, exported_at FROM tracks
           WHERE id IS NOT NULL AND exported_at IS NOT NULL)
SELECT * FROM (
  SELECT id, d AS delivery_date, exported_at,
         (SELECT max(b.exported_at) FROM r b WHERE b.id = a.id AND b.d < a.d) AS newest_before
  FROM r a)
WHERE exported_at < newest_before
"""

TOP_TRACKS_PER_DECADE_SQL = f"""
WITH {VALID_TRACKS_CTE.strip()},
best AS (SELECT decade, id, max(popularity) AS best_popularity FROM typed WHERE decade IS NOT NULL GROUP BY ALL)
SELECT decade, position, id, best_popularity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY decade ORDER BY best_popularity DESC, id ASC) AS INTEGER)
    AS position FROM best)
WHERE position <= 10
"""

# The rule names are those of validation, in its order.
LOST_TRACKS_SQL = f"""
WITH {CURRENT_VALID_CTE.strip()}, {VALID_TRACKS_CTE.strip()},
delivered AS (SELECT id, max(make_date(year, month, day)) AS d FROM valid GROUP BY id)
SELECT l.id,
       CASE WHEN l.name IS NULL THEN 'missing_name'
            WHEN coalesce({lenient_int_sql('l.popularity')} NOT BETWEEN 0 AND 100, TRUE) THEN 'bad_popularity'
            WHEN coalesce({lenient_int_sql('l.duration_ms', 'BIGINT')} <= 0, TRUE) THEN 'bad_duration'
            ELSE 'bad_release_date' END AS reason,
       make_date(l.year, l.month, l.day) AS newest_delivery, v.d AS last_valid_delivery
FROM latest l ANTI JOIN current c USING (id) LEFT JOIN delivered v ON v.id = l.id
"""

RELEASE_LAG_BY_DECADE_SQL = f"""
WITH {CURRENT_VALID_CTE.strip()},
firsts AS (SELECT id, min(make_date(year, month, day)) AS first_delivery FROM tracks WHERE id IS NOT NULL GROUP BY id),
lags AS (
  SELECT c.decade, date_diff('day', TRY_CAST(l.release_date AS DATE), f.first_delivery) AS lag
  FROM current c JOIN latest l USING (id) JOIN firsts f USING (id)
  WHERE regexp_full_match(l.release_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND l.release_date >= '0001')
SELECT decade, count(*) AS nb_tracks, min(lag)::INTEGER AS min_lag_days, quantile_disc(lag, 0.5)::INTEGER AS median_lag_days,
       max(lag)::INTEGER AS max_lag_days, avg(lag) AS avg_lag_days
FROM lags WHERE lag IS NOT NULL GROUP BY decade
"""


def _tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracks")


def current_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of every track id across all deliveries."""
    return version_ops.latest_versions(_tracks(spark, tables_dir))


def current_valid(tracks: DataFrame, columns: Sequence[str] = CURRENT_VALID_COLUMNS) -> DataFrame:
    """``columns`` of the newest versions that pass validation, typed, with release year and decade.

    Only what these columns and the validation rules read is scanned and
    shuffled.  Of a name that is not asked for, only its presence is.
    """
    needed = {*RULE_COLUMNS, *version_ops.VERSION_KEYS, *columns}
    narrow = tracks.select(*(c for c in tracks.columns if c in needed))
    if "name" not in columns:
        narrow = narrow.withColumn("name", F.when(F.col("name").isNotNull(), ""))
    return cast_tracks(valid_rows(version_ops.latest_versions(narrow))).select(*columns)


def current_valid_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalogue: one valid, typed row per track id."""
    return current_valid(_tracks(spark, tables_dir))


def duplicate_track_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track ids delivered more than once with their repeat and delivery profile."""
    return version_ops.version_profile(_tracks(spark, tables_dir))


def new_tracks_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery date: rows, first-seen ids and re-delivered ids."""
    return version_ops.new_ids_per_day(_tracks(spark, tables_dir))


def late_rows_report(spark: SparkSession, tables_dir: str, max_lag_days: int = 3) -> DataFrame:
    """Rows that landed more than ``max_lag_days`` after export."""
    return version_ops.late_rows(_tracks(spark, tables_dir), max_lag_days)


def out_of_order_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows delivered after a newer version of the same id."""
    return version_ops.out_of_order(_tracks(spark, tables_dir))


def track_popularity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Oldest versus newest readable popularity of multi-version tracks."""
    return version_ops.popularity_changes(_tracks(spark, tables_dir))


def lost_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tracks whose newest version is invalid: the rule it fails, its delivery, and the last valid delivery of the track."""
    return version_ops.lost_versions(_tracks(spark, tables_dir))


def release_lag_by_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from release to first delivery per decade, over current tracks with a full release date."""
    tracks = _tracks(spark, tables_dir)
    return version_ops.release_lags(current_valid(tracks, ("id", "release_date", "decade")), tracks)


def top_tracks_per_decade(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per decade, the ``n`` distinct tracks with the highest best popularity."""
    typed = cast_tracks(valid_rows(_tracks(spark, tables_dir))).where(F.col("decade").isNotNull())
    best = typed.groupBy("decade", "id").agg(F.max("popularity").alias("best_popularity"))
    top = top_n_per_group(best, "decade", [desc("best_popularity"), asc("id")], n)
    return top.select("decade", F.col("position").cast("int").alias("position"), "id", "best_popularity")


def merged_days(spark: SparkSession, table_root: str) -> set:
    """Delivery dates already merged into a current-tracks table (folders with a commit marker), on any Hadoop file system."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{table_root}/merged_day=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return {status.getPath().getParent().getName().split("=", 1)[1] for status in found or []}


def _newest_snapshot(spark: SparkSession, table_root: str) -> tuple[DataFrame | None, int, list[str]]:
    """The newest snapshot, its number (0: none yet) and the merged days it holds."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table_root}_folded/snapshot=*/_SUCCESS")
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    numbers = [int(status.getPath().getParent().getName().split("=", 1)[1]) for status in found or []]
    if not numbers:
        return None, 0, []
    last = max(numbers)
    days = [r["day"] for r in spark.read.parquet(f"{table_root}_folded/snapshot={last}").collect()]
    return spark.read.parquet(f"{table_root}_compacted/snapshot={last}"), last, days


def _stored_versions(spark: SparkSession, table_root: str) -> DataFrame:
    """Every version stored in a current-tracks table: the newest snapshot and the days it does not hold."""
    days = spark.read.parquet(table_root)
    snapshot, _, folded = _newest_snapshot(spark, table_root)
    if snapshot is not None:
        days = days.where(~F.col("merged_day").cast("string").isin(folded))
        return snapshot.unionByName(days.drop("merged_day"))
    return days.drop("merged_day")


def current_table(spark: SparkSession, table_root: str) -> DataFrame:
    """The current-tracks table: the greatest stored version per id."""
    return version_ops.latest_versions(_stored_versions(spark, table_root))


def compact_current(spark: SparkSession, table_root: str) -> str | None:
    """Fold every merged day into a new snapshot beside the table; returns the last of these days.

    Day folders stay, since they record which dates were merged.  The list of
    folded days is written last and makes the snapshot count, so a day that is
    merged afterwards is read whatever its date.
    """
    done = sorted(merged_days(spark, table_root))
    if not done:
        return None
    number = _newest_snapshot(spark, table_root)[1] + 1
    current_table(spark, table_root).write.mode("overwrite").parquet(f"{table_root}_compacted/snapshot={number}")
    days = spark.createDataFrame([(d,) for d in done], "day string")
    days.write.mode("overwrite").parquet(f"{table_root}_folded/snapshot={number}")
    return done[-1]


def merge_delivery(spark: SparkSession, day_rows: DataFrame, table_root: str, day: str) -> bool:
    """Upsert one delivery date into the current-tracks table; False when it was merged before.

    Only the day's versions that beat the stored version of their id are
    written, into the day's own folder; the folder's commit marker records
    the merge, so a rerun is a no-op and a stopped run resumes at the first
    unmerged date.  Stored versions of ids that the day does not bring are
    passed over before anything is shuffled.
    """
    merged = merged_days(spark, table_root)
    if day in merged:
        return False
    incoming = version_ops.latest_versions(day_rows)
    if merged:
        incoming = stored(incoming, "delivery")
        versions = _stored_versions(spark, table_root).select("id", version_ops.version_key().alias("__stored"))
        versions = lookup_join(versions, incoming.select("id"), "id", "left_semi")
        greatest = versions.groupBy("id").agg(F.max("__stored").alias("__stored"))
        incoming = incoming.join(greatest, "id", "left").where(
            F.col("__stored").isNull() | (version_ops.version_key() > F.col("__stored"))
        ).drop("__stored")
    incoming.write.mode("overwrite").parquet(f"{table_root}/merged_day={day}")
    return True


MERGE_COLUMNS = ("id", "popularity", "id_artists", "release_date", "exported_at", "year", "month", "day")


def merge_delivery_into_current(spark: SparkSession, tables_dir: str, table_root: str | None = None) -> DataFrame:
    """Merge every delivery date, ascending, into a current-tracks table and return the table."""
    from cadenza.functions.dates import delivery_date
    from cadenza.sources.tables import scratch_path

    root = table_root or scratch_path(spark, "current-tracks")
    tracks = _tracks(spark, tables_dir).select(*MERGE_COLUMNS).withColumn("delivery", delivery_date())
    days = [r["delivery"].isoformat() for r in tracks.select("delivery").distinct().orderBy("delivery").collect()]
    # Laid out by date once, so that a merge reads its own day and not the whole table.
    by_day = scratch_path(spark, "deliveries")
    tracks.repartition("delivery", F.pmod(F.xxhash64("id"), F.lit(16))).write.partitionBy("delivery").parquet(by_day)
    schema = tracks.drop("delivery").schema
    for day in days:
        merge_delivery(spark, spark.read.schema(schema).parquet(f"{by_day}/delivery={day}"), root, day)
    return current_table(spark, root).select(*MERGE_COLUMNS)
