"""Typing of validated track rows and derived release year and decade."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cadenza.functions.casts import lenient_double, lenient_integer
from cadenza.functions.dates import decade, release_year


AUDIO_COLUMNS = ("danceability", "energy", "tempo")


def _double(df: DataFrame, name: str):
    if isinstance(df.schema[name].dataType, StringType):
        return lenient_double(name)
    return F.col(name).cast("double")


def cast_tracks(df: DataFrame) -> DataFrame:
    """Type popularity (int), duration_ms (bigint) and those audio features present (double).

    Text that does not read as a number becomes NULL; release_year is the
    first four characters of release_date read leniently and decade is the
    year rounded down to a multiple of ten.  Other columns pass unchanged.
    """
    return df.withColumns(
        {
            "popularity": lenient_integer("popularity", "int"),
            "duration_ms": lenient_integer("duration_ms", "bigint"),
            **{c: _double(df, c) for c in AUDIO_COLUMNS if c in df.columns},
        }
    ).withColumn("release_year", release_year("release_date")).withColumn("decade", decade("release_year"))


TYPED_COLUMNS = (
    "id", "name", "popularity", "duration_ms", "danceability", "energy", "tempo",
    "release_date", "release_year", "decade", "year", "month", "day",
)
