"""Validation of raw track rows.

A row is valid when it has an id and a name (an empty name passes), a
popularity readable as an integer in 0..100, a duration readable as an
integer above 0, and a release date of at least four characters (its content
is not checked, so 'unknown' passes).  The rules are plain column predicates,
so the NULL checks reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.casts import lenient_integer

# Rule names in the order they are checked.
RULE_ORDER = ("missing_id", "missing_name", "bad_popularity", "bad_duration", "bad_release_date")


# The columns that the validation rules read.
RULE_COLUMNS = ("id", "name", "popularity", "duration_ms", "release_date")


def rule_failures() -> list[tuple[str, Column]]:
    """(rule name, predicate true when the row fails the rule), in checking order."""
    popularity = lenient_integer("popularity", "int")
    duration = lenient_integer("duration_ms", "bigint")
    return [
        ("missing_id", F.col("id").isNull()),
        ("missing_name", F.col("name").isNull()),
        ("bad_popularity", F.coalesce(~popularity.between(0, 100), F.lit(True))),
        ("bad_duration", F.coalesce(duration <= 0, F.lit(True))),
        ("bad_release_date", F.coalesce(F.length("release_date") < 4, F.lit(True))),
    ]


def is_valid() -> Column:
    """True exactly when a row passes every rule."""
    ok = F.lit(True)
    for _, fails in rule_failures():
        ok = ok & ~fails
    return ok


def first_failed_rule() -> Column:
    """Name of the first rule a row fails, NULL for a valid row."""
    expr = None
    for name, fails in rule_failures():
        expr = F.when(fails, F.lit(name)) if expr is None else expr.when(fails, F.lit(name))
    return expr


def valid_rows(tracks: DataFrame) -> DataFrame:
    """Rows passing every rule, repeats included."""
    return tracks.where(F.col("id").isNotNull() & F.col("name").isNotNull() & is_valid())


def validation_audit(tracks: DataFrame) -> DataFrame:
    """One row: rows_in, rows_kept, rows_removed, counted in a single pass."""
    counted = tracks.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(is_valid()).alias("rows_kept"),
    )
    return counted.withColumn("rows_removed", F.col("rows_in") - F.col("rows_kept"))


def quarantine(tracks: DataFrame) -> DataFrame:
    """Invalid rows with the first rule they fail, raw values unchanged."""
    reason = first_failed_rule()
    return tracks.select(
        "id", "name", "popularity", "duration_ms", "release_date", "year", "month", "day", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
