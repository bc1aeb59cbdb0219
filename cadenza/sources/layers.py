"""Date-stamped Parquet layers (raw and silver).

A layer is a Parquet root partitioned by integer ``year, month, day``.  A
rerun for one date replaces that date's partition, also when it now has no
rows, and leaves other days as they are.  A stopped write leaves no partial
partition because Spark commits files only when their job succeeds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

DATE_COLUMNS = ("year", "month", "day")


def stamp_date(df: DataFrame, run_date: dt.date) -> DataFrame:
    """Add or replace integer ``year, month, day`` with the run date."""
    return df.withColumns(
        {
            "year": F.lit(run_date.year).cast("int"),
            "month": F.lit(run_date.month).cast("int"),
            "day": F.lit(run_date.day).cast("int"),
        }
    )


def write_date(df: DataFrame, root: str, run_date: dt.date) -> None:
    """Replace the partition of ``run_date`` with ``df``, whose own date columns are left out.

    Without rows the partition becomes an empty file, so no row of an earlier run stays.
    """
    path = f"{root}/year={run_date.year}/month={run_date.month}/day={run_date.day}"
    df.drop(*DATE_COLUMNS).write.mode("overwrite").parquet(path)


def write_layer(
    df: DataFrame,
    root: str,
    num_files: int | None = None,
    replace: str = "dates",
) -> None:
    """Write ``df`` partitioned by ``year, month, day`` under ``root``.

    ``replace='dates'`` replaces only the dates present in ``df``;
    ``replace='all'`` replaces the whole layer.  ``num_files`` spreads each
    date over that many files by hashing whole rows instead of one file per
    task; by default Spark's adaptive execution sizes the output.
    """
    if num_files:
        df = df.repartition(num_files, *DATE_COLUMNS, F.xxhash64(*df.columns))
    mode = "dynamic" if replace == "dates" else "static"
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", mode)
        .partitionBy(*DATE_COLUMNS)
        .parquet(root)
    )


def read_layer(
    spark: SparkSession, root: str, run_date: dt.date | None = None, schema: StructType | None = None
) -> DataFrame:
    """Read a layer; with ``run_date`` only that partition is scanned.

    A layer written without any row holds no file to take a schema from, so
    give ``schema`` where that can happen.
    """
    df = (spark.read.schema(schema) if schema else spark.read).parquet(root)
    if run_date is not None:
        df = df.where(
            (F.col("year") == run_date.year) & (F.col("month") == run_date.month) & (F.col("day") == run_date.day)
        )
    return df
