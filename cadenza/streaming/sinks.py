"""Idempotent micro-batch outputs.

A changelog is a folder of ``batch_id=<n>`` sub-folders, one per micro-batch,
each written with overwrite: re-running a batch after a failure replaces
its own output and nothing else, which makes the output exactly-once.
Readers take, per key, the row of the greatest batch (for update-mode
aggregates) or the last batch (for complete-mode snapshots).  A compaction
writes the latest row per key up to some batch into a sibling folder; readers
then combine the newest compaction with the batches after it, so reading
costs one table plus the recent batches however long the job has run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def changelog_writer(root: str, partition_by: Sequence[str] = ()) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch to ``<root>/batch_id=<n>``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{root}/batch_id={batch_id}")

    return write


def read_changelog(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batches of a changelog, with their ``batch_id``."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root)


def latest_per_key(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the greatest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return log.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).drop("__r", "batch_id")


def compacted_root(root: str) -> str:
    return f"{root.rstrip('/')}_compacted"


def _newest_compaction(spark: SparkSession, root: str):
    from pyspark.errors import AnalysisException

    try:
        compacted = spark.read.parquet(compacted_root(root))
    except AnalysisException:
        return None, None
    upto = compacted.agg(F.max("upto")).first()[0]
    return compacted, upto


def _latest_up_to(spark: SparkSession, root: str, keys: Sequence[str], last: int | None) -> DataFrame:
    log = read_changelog(spark, root)
    if last is not None:
        log = log.where(F.col("batch_id") <= last)
    compacted, upto = _newest_compaction(spark, root)
    if upto is not None and (last is None or upto <= last):
        base = compacted.where(F.col("upto") == upto).drop("upto").withColumn("batch_id", F.lit(upto))
        log = base.unionByName(log.where(F.col("batch_id") > upto))
    return latest_per_key(log, keys)


def read_latest(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """Per key, the newest row of an update-mode changelog, using its newest compaction if any."""
    return _latest_up_to(spark, root, keys, None)


def compact_changelog(spark: SparkSession, root: str, keys: Sequence[str]) -> int | None:
    """Write the newest row per key of every batch so far to ``<root>_compacted/upto=<n>``; returns n.

    Batches are left in place (they may belong to another run); readers
    skip those at or below the newest compaction by their partition value.
    Batches written while the compaction runs are not included.
    """
    last = read_changelog(spark, root).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    current = _latest_up_to(spark, root, keys, last)
    current.write.mode("overwrite").parquet(f"{compacted_root(root)}/upto={last}")
    return last


def last_snapshot(log: DataFrame) -> DataFrame:
    """Rows of the greatest batch of a complete-mode changelog."""
    last = log.agg(F.max("batch_id").alias("batch_id"))
    return log.join(last, "batch_id", "left_semi").drop("batch_id")


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query to process everything and stop; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
