"""Catalog and database tables: Spark catalog tables and JDBC tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def database_folder(spark: SparkSession, database: str) -> str:
    """The folder of a database in the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db"


def write_table(df: DataFrame, database: str, name: str, folder: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table ``name`` of ``database`` with ``df`` and return it as stored.

    The files lie in ``<folder>/<name>``, by default in the warehouse.  As the
    path is explicit, a new session whose catalog does not know the table yet
    replaces it just the same.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    writer = df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    table = f"`{database}`.`{name}`"
    writer.option("path", f"{folder or database_folder(spark, database)}/{name}").saveAsTable(table)
    return spark.table(table)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, num_writers: int | None = None) -> None:
    """Replace a database table over JDBC (drop, create, insert).

    ``num_writers`` bounds the number of concurrent connections by
    coalescing the DataFrame before the insert.
    """
    if num_writers:
        df = df.coalesce(num_writers)
    df.write.jdbc(url, table, mode="overwrite", properties=properties or {})


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a whole database table; with a numeric ``partition_column`` and bounds, in parallel ranges."""
    if partition_column:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=properties or {},
        )
    return spark.read.jdbc(url, table, properties=properties or {})
