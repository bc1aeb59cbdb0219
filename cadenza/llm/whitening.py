"""Whitening of embeddings with many repeated vectors: the covariance is fitted on distinct vectors and their counts.

Equal vectors are grouped once.  Sums and the centred covariance weigh each
distinct vector with its count (or with one), each distinct vector is whitened
once, and the results are joined back to the rows.  The matrix products run in
the tasks on blocks of vectors; only matrices of one number for each two
dimensions are added up, in a tree of small steps.

Vectors are whole numbers, as quantised embeddings are, so sums, means and
distances from the mean are exact however large the values' common offset is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.sources.tables import stored

# Partial sums that one task adds up.
FAN_IN = 32
# Vectors multiplied at once.
BLOCK = 4_096
# Components whose variance is below this share of the total have none beyond rounding.
LEAST_SHARE = 1e-13


def _table(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def total(vectors: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """The sum of ``part`` over all blocks of rows; None without rows.

    Every task adds up its own blocks, and up to ``FAN_IN`` results are added
    by one task in each further step, so no task and no driver holds many.
    """

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result = None
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                found = part(batch.slice(at, BLOCK))
                result = found if result is None else result + found
        if result is not None:
            yield pa.RecordBatch.from_arrays([pa.array([result.tobytes()]), pa.array([result.dtype.str])], ["sums", "kind"])

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        result, kind = None, None
        for batch in batches:
            for sums, kind in zip(batch["sums"].to_pylist(), batch["kind"].to_pylist()):
                found = np.frombuffer(sums, dtype=kind)
                result = found if result is None else result + found
        if result is not None:
            yield pa.RecordBatch.from_arrays([pa.array([result.tobytes()]), pa.array([kind])], ["sums", "kind"])

    schema = "sums binary, kind string"
    sums = stored(vectors.mapInArrow(first, schema), "partial-sums")
    left = sums.count()
    while left > 1:
        sums = stored(sums.repartition(-(-left // FAN_IN)).mapInArrow(again, schema), "partial-sums")
        left = sums.count()
    row = sums.first()
    return None if row is None else np.frombuffer(row["sums"], dtype=row["kind"])


def _whiten_batches(dims: int, n: int, sums: np.ndarray, projection: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK):
                block = batch.slice(at, BLOCK)
                scaled = n * _table(block["vector"], dims) - sums
                whitened = (scaled / n) @ projection
                # Squares of large sets exceed 64 bits; such a deviation is NULL.
                fits = (scaled.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 - 2.0**11
                deviation = pa.array((scaled * scaled).sum(axis=1), mask=~fits)
                offsets = pa.array(np.arange(len(whitened) + 1) * projection.shape[1], pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [block["hash_a"], block["hash_b"], block["weight"], deviation, lists], ["hash_a", "hash_b", "weight", "deviation", "whitened"]
                )

    return run


def whiten(vectors: DataFrame, components: int = 32, count_copies: bool = True) -> DataFrame:
    """``vec_id, n, deviation, whitened, explained, identity_error`` for each row of ``vectors`` (``vec_id, vector``).

    ``vector`` is an array of bigint.  The mean and the covariance are those of
    all rows, or of the distinct vectors with ``count_copies=False``; ``n`` is
    their number.  ``whitened`` holds the centred vector's values on the
    ``components`` directions of greatest variance, greatest first, each divided
    by its standard deviation; ``explained`` is the share of each in the total
    variance.  Directions without variance are left out, so both can be shorter,
    and empty when all vectors are equal.  ``deviation`` is the squared distance
    from the mean times n * n, exact, or NULL if it exceeds 64 bits.
    ``identity_error`` is the largest difference between the covariance of the
    whitened vectors and the identity matrix.

    Rows whose vector is NULL, empty or holds a NULL are left out.  Shorter
    vectors count as if zeros followed.
    """
    spark = vectors.sparkSession
    rows = vectors.select("vec_id", "vector").where("size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")
    sizes = rows.agg(F.min(F.size("vector")), F.max(F.size("vector"))).first()
    dims = sizes[1]
    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, n bigint, deviation bigint, whitened array<double>, explained array<double>, identity_error double"
    if dims is None:
        return spark.createDataFrame([], schema)
    if sizes[0] < dims:
        rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(dims) - F.size("vector"))))
    rows = rows.withColumns({"hash_a": F.xxhash64("vector"), "hash_b": F.xxhash64(F.lit(1), "vector")})

    weight = F.count(F.lit(1)) if count_copies else F.lit(1).cast("bigint")
    distinct = stored(rows.groupBy("hash_a", "hash_b", "vector").agg(weight.alias("weight")), "distinct-vectors")

    def first_moments(block: pa.RecordBatch) -> np.ndarray:
        weights = block["weight"].to_numpy()
        return np.r_[weights.sum(), weights @ _table(block["vector"], dims)]

    n, *sums = total(distinct, first_moments).tolist()
    sums = np.array(sums, dtype=np.int64)

    def scatter(block: pa.RecordBatch) -> np.ndarray:
        centred = (n * _table(block["vector"], dims) - sums) / n
        return ((centred * block["weight"].to_numpy()[:, None]).T @ centred).ravel()

    covariance = total(distinct, scatter).reshape(dims, dims) / n
    values, directions = np.linalg.eigh(covariance)
    variance = np.trace(covariance)
    kept = [k for k in np.argsort(-values)[:components] if values[k] > LEAST_SHARE * variance]
    projection = directions[:, kept] / np.sqrt(values[kept])

    types = "hash_a bigint, hash_b bigint, weight bigint, deviation bigint, whitened array<double>"
    whitened = stored(distinct.mapInArrow(_whiten_batches(dims, n, sums, projection), types), "whitened")

    def whitened_scatter(block: pa.RecordBatch) -> np.ndarray:
        table = _table(block["whitened"], len(kept))
        return ((table * block["weight"].to_numpy()[:, None]).T @ table).ravel()

    error = 0.0
    if kept:
        error = float(np.abs(total(whitened, whitened_scatter).reshape(len(kept), -1) / n - np.eye(len(kept))).max())
    explained = F.array(*(F.lit(float(values[k] / variance)) for k in kept)).cast("array<double>")
    joined = rows.select("vec_id", "hash_a", "hash_b").join(whitened, ["hash_a", "hash_b"])
    return joined.select(
        "vec_id", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", explained.alias("explained"), F.lit(error).alias("identity_error")
    )
