"""Release years, decades and delivery dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.functions.casts import lenient_integer


def release_year(release_date: Column | str = "release_date") -> Column:
    """The first four characters of a release date read as a lenient integer."""
    c = F.col(release_date) if isinstance(release_date, str) else release_date
    return lenient_integer(F.substring(c, 1, 4), "int")


def decade(year: Column | str = "release_year") -> Column:
    """Year minus year mod 10 (remainder keeps the sign of the year); NULL stays NULL."""
    y = F.col(year) if isinstance(year, str) else year
    return (y - y % 10).cast("int")


def delivery_date(year: str = "year", month: str = "month", day: str = "day") -> Column:
    """The delivery date of a row from its integer partition columns."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def days_since_epoch(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp as a date, independent of the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(86_400_000_000)).cast("int"))
