"""Track CSV deliveries held as text lines (file, line_no, line).

Each file's first line is its header and names the columns, so files with
different column orders read into the same columns.  Parsing is done with
Spark's regular-expression functions on every line independently: a field
that starts with a double quote goes on over commas up to the closing quote
(``""`` standing for one quote), any other field ends at the next comma and
keeps its quotes.  A line is malformed when it holds an odd number of double
quotes, or when its field count differs from its header's.  Headers reach their lines
through the skew-aware lookup join, so one very large file is no problem.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.operators.joins import lookup_join

# The sixteen columns of a track delivery, in their first column order.
TRACK_CSV_COLUMNS = (
    "id", "name", "popularity", "duration_ms", "explicit", "artists", "id_artists", "release_date",
    "danceability", "energy", "key", "loudness", "mode", "valence", "tempo", "time_signature",
)

# A quoted run with "" escapes.  Possessive repeats keep no way back, so a run of any length needs no stack.
QUOTED = r'"(?:[^"]++|"")*+"'
# One field after a separating comma: a quoted run with what follows it, or text up to the next comma.
FIELD_PATTERN = rf",({QUOTED}[^,]*+|[^,]*+)"
BYTE_ORDER_MARK = "﻿"


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def raw_fields(line: Column) -> Column:
    """The line's fields as written (quoted fields keep their quotes)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def field_value(field: Column) -> Column:
    """A field's value: outer quotes removed and ``""`` read as one quote where quotes wrap it whole, empty as NULL."""
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    value = F.when(field.rlike(rf"\A{QUOTED}\z"), inner).otherwise(field)
    return F.when(value != "", value)


def quote_count(line: Column) -> Column:
    return F.length(line) - F.length(F.regexp_replace(line, '"', ""))


def classify_lines(lines: DataFrame, **join_options) -> DataFrame:
    """Every line with its header's fields and a ``status``: skipped, unbalanced_quote, field_count or ok."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file",
        strip_bom(F.col("line")).alias("__header"),
    ).withColumn("__names", F.transform(raw_fields(F.col("__header")), field_value))
    joined = lookup_join(lines, headers, "file", "left", **join_options)
    text = strip_bom(F.col("line"))
    expected = F.size("__names")
    found = F.size(raw_fields(text))
    status = (
        F.when((F.col("line") == "") | (text == F.col("__header")), "skipped")
        .when(quote_count(F.col("line")) % 2 == 1, "unbalanced_quote")
        .when(found != expected, "field_count")
        .otherwise("ok")
    )
    return joined.select(
        "file", "line_no", "line", "__names", status.alias("status"), expected.alias("expected_fields"),
        found.alias("found_fields"),
    )


def parse_lines(classified: DataFrame) -> DataFrame:
    """Well-formed data lines as text columns taken by header name, with file and line_no."""
    ok = classified.where(F.col("status") == "ok").withColumn(
        "__values", F.transform(raw_fields(F.col("line")), field_value)
    )
    cols = []
    for name in TRACK_CSV_COLUMNS:
        pos = F.array_position("__names", F.lit(name))
        cols.append(F.when(pos > 0, F.element_at("__values", pos.cast("int"))).alias(name))
    return ok.select("file", "line_no", *cols)


def malformed_lines(classified: DataFrame) -> DataFrame:
    """Malformed lines with the reason, expected and found field counts, and the original text."""
    bad = classified.where(F.col("status").isin("unbalanced_quote", "field_count"))
    return bad.select(
        "file",
        "line_no",
        F.col("status").alias("reason"),
        F.col("expected_fields").cast("int").alias("expected_fields"),
        F.when(F.col("status") == "field_count", F.col("found_fields")).cast("int").alias("found_fields"),
        "line",
    )


def file_delivery_date(file: Column) -> Column:
    """The delivery date in a file name such as ``tracks_2026-09-01_a.csv``."""
    return F.to_date(F.regexp_extract(file, r"(\d{4}-\d{2}-\d{2})", 1))
