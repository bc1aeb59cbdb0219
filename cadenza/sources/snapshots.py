"""Stored tables that are replaced in one step.

A table is a folder of numbered snapshots, each a whole Parquet dataset.  The
newest finished one is the table.  A new state is written beside it, and counts
from the moment Spark's commit marker lies in its folder, so readers see the
old state or the new one, never a part, and a stopped write changes nothing.
A number that was left unfinished is written again.  Older snapshots stay for
readers that have them open, and until you clear them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def finished(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished snapshots, ascending, on any Hadoop file system."""
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/snapshot=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers)
    return sorted(int(status.getPath().getParent().getName().split("=", 1)[1]) for status in found or [])


def read_snapshot(spark: SparkSession, root: str, below: int | None = None) -> DataFrame | None:
    """The table as last finished, or as it stood before snapshot ``below``; None if there is none."""
    numbers = [n for n in finished(spark, root) if below is None or n < below]
    return spark.read.parquet(f"{root}/snapshot={numbers[-1]}") if numbers else None


def write_snapshot(df: DataFrame, root: str, number: int | None = None) -> DataFrame:
    """Make ``df`` the new state of the table and return it as stored.

    Without ``number`` it follows the newest.  A job that may be repeated gives
    the number, so that its second run replaces what the first one wrote.
    """
    spark = df.sparkSession
    if number is None:
        number = max(finished(spark, root), default=0) + 1
    path = f"{root}/snapshot={number}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
