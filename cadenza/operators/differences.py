"""What changed between two states of a table, counting repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows of ``after`` that ``before`` lacks (``added``) and the other way round, each as often as it differs.

    Rows are equal when all columns are, NULLs included.  Both tables are
    counted in one aggregation, so equal rows are dropped before they meet.
    """
    columns = after.columns
    signed = before.select(*columns, F.lit(-1).alias("__n")).unionByName(after.select(*columns, F.lit(1).alias("__n")))
    net = signed.groupBy(*columns).agg(F.sum("__n").alias("__n")).where("__n != 0")
    repeats = F.sequence(F.lit(1), F.abs("__n"))
    return net.withColumns({"added": F.col("__n") > 0, "__n": F.explode(repeats)}).drop("__n")
