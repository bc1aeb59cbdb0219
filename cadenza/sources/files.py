"""Delimited text files read with Spark's CSV reader."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Columns always read as text: dates in mixed shapes must keep their original spelling.
TEXT_COLUMNS = ("release_date",)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None, **options) -> DataFrame:
    """Read CSV files with a header row.

    A doubled quote inside a quoted field is one quote (``escape='"'``), so
    ``"Say ""Hi"", now"`` is one field.  Without ``schema`` the types are
    inferred, except that ``release_date`` stays text.  Other reader
    options pass through and override these defaults.
    """
    settings = {"header": "true", "escape": '"', "mode": "PERMISSIVE"}
    settings.update({k: (str(v).lower() if isinstance(v, bool) else str(v)) for k, v in options.items()})
    reader = spark.read.options(**settings)
    if schema is not None:
        return reader.schema(schema).csv(path)
    inferred = reader.option("inferSchema", "true").csv(path).schema
    fields = [
        StructField(f.name, StringType(), True) if f.name in TEXT_COLUMNS else f for f in inferred.fields
    ]
    return reader.schema(StructType(fields)).csv(path)
