"""Mixing sources to target weights with a fair (Pfair) block schedule.

Every source is cut into blocks of equal bytes.  Block j of a source with
share w may not be placed before slot floor(j / w) and must be placed by slot
ceil((j + 1) / w); the placed block is always the released one with the
earliest deadline.  Up to every slot, each source has then had its share of
the blocks to within less than one block.

Shares are exact ratios of the weights, never rounded, so nothing drifts however
long the input or however many the sources.  The schedule needs the number of
blocks of each source only, and takes one step for each block.  It is worked out
in stretches, each stored before the next one starts, so its memory depends on
the number of sources and not on the input.  Documents are joined to their
block's slot on the executors.
"""

from __future__ import annotations

import heapq
from array import array
from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.sharding import text_bytes
from cadenza.sources.tables import read_table, scratch_path

BLOCK_BYTES = 1 << 18
# Documents of one source whose sizes are summed in one task, on average.
ROWS_PER_RUN = 5_000
# Blocks that are scheduled at once.  A schedule of one stretch is broadcast.
STRETCH_BLOCKS = 1_000_000


def fair_schedule(
    weights: Mapping[str | None, float], blocks: Mapping[str | None, int], stretch: int = STRETCH_BLOCKS
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(source number in ``blocks``, its block, slot) of all blocks by slot, earliest deadline first, ``stretch`` at a time.

    Sources of weight 0 have no share while others last: they follow after
    them, in equal parts.
    """
    numbers = {k: n for n, k in enumerate(blocks)}
    named = sorted((k for k in blocks if weights.get(k, 0) > 0), key=str)
    later = [k for k in blocks if weights.get(k, 0) <= 0]
    rows, slot = array("q"), 0
    for names, shares in ((named, [Fraction(weights[k]) for k in named]), (later, [Fraction(1)] * len(later))):
        total, start = sum(shares), slot
        per_block = [(total / w).as_integer_ratio() for w in shares]  # slots for each block
        placed = [0] * len(names)
        waiting = [(start, n) for n, k in enumerate(names) if blocks[k]]  # (release of the next block, source)
        ready: list[tuple[int, int]] = []  # (deadline, source)
        while waiting or ready:
            if not ready:
                slot = max(slot, waiting[0][0])
            while waiting and waiting[0][0] <= slot:
                _, n = heapq.heappop(waiting)
                up, down = per_block[n]
                heapq.heappush(ready, (start - (-(placed[n] + 1) * up // down), n))
            _, n = heapq.heappop(ready)
            rows.extend((numbers[names[n]], placed[n], slot))
            placed[n] += 1
            slot += 1
            if placed[n] < blocks[names[n]]:
                up, down = per_block[n]
                heapq.heappush(waiting, (max(slot, start + placed[n] * up // down), n))
            if len(rows) == 3 * stretch:
                yield tuple(np.array(rows).reshape(-1, 3).T)
                rows = array("q")
    if rows:
        yield tuple(np.array(rows).reshape(-1, 3).T)


def fair_slots(weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> dict[str | None, np.ndarray]:
    """The slot of each of the ``blocks`` of every source, as ``fair_schedule`` gives them."""
    parts = [np.zeros((3, 0), dtype=np.int64), *map(np.stack, fair_schedule(weights, blocks))]
    number, _, slot = np.concatenate(parts, axis=1)
    return {k: slot[number == n] for n, k in enumerate(blocks)}


def _stored_schedule(spark: SparkSession, weights: Mapping[str | None, float], blocks: Mapping[str | None, int]) -> DataFrame:
    """``__number, mix_block, mix_slot`` of all blocks: broadcast if it is one stretch, else a table in the shared folder."""
    schema = "__number bigint, mix_block bigint, mix_slot bigint"
    names = [part.split()[0] for part in schema.split(", ")]
    total, path = sum(blocks.values()), scratch_path(spark, "schedule")
    for n, columns in enumerate(fair_schedule(weights, blocks, max(1, min(total, STRETCH_BLOCKS)))):
        part = spark.createDataFrame(pa.table(dict(zip(names, columns))), schema)
        if total <= STRETCH_BLOCKS:
            return F.broadcast(part)
        part.write.parquet(f"{path}/stretch={n}")
    return spark.read.schema(schema).parquet(path) if total else spark.createDataFrame([], schema)


def tempered(totals: Mapping[str | None, int], exponent: float) -> dict[str | None, float]:
    """Weights between the sources' own shares (exponent 1) and equal ones (exponent 0)."""
    return {k: max(1, v) ** exponent for k, v in totals.items()}


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.7,
    block_bytes: int = BLOCK_BYTES,
    seed: int = 17,
) -> DataFrame:
    """``docs`` with ``mix_block`` (of its source), ``mix_slot`` and ``mix_order`` (within the block).

    Reading by ``mix_slot, mix_order`` gives the mixed stream.  ``docs`` needs
    ``doc_id``, ``text`` and ``source``, or ``size`` in place of ``text``.
    Without ``weights``, they follow from the sources' bytes by ``exponent``.
    A source that ``weights`` does not name, or gives 0, comes after all others.

    Every document is placed exactly once.  The share of each source holds to
    within one block for as long as it has blocks; once a source is used up
    its slots stay empty and the others go on in their own proportions.  A
    block holds whole documents, and its borders are set on running bytes, so
    long documents do not add up to a drift.  A NULL source is a source; NULL
    texts count one byte.  Existing columns of the three names are replaced.

    A source may hold most of the rows: its running sums are taken over many
    runs of about ``ROWS_PER_RUN`` documents in parallel.
    """
    spark = docs.sparkSession
    docs = docs.drop("mix_block", "mix_slot", "mix_order")
    size = F.col("size") if "size" in docs.columns and "text" not in docs.columns else text_bytes("text")
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text") if "text" in docs.columns else F.col("size"))
    placed = docs.withColumns({"__size": size, "mix_order": order})

    totals = {r[0]: (r[1], r[2]) for r in placed.groupBy("source").agg(F.sum("__size"), F.count(F.lit(1))).collect()}
    chosen = tempered({k: v[0] for k, v in totals.items()}, exponent) if weights is None else {k: weights.get(k, 0) for k in totals}
    schedule = _stored_schedule(spark, chosen, {k: v[0] // block_bytes + 1 for k, v in totals.items()})
    runs = {k: max(1, round(n / ROWS_PER_RUN)) for k, (_, n) in totals.items()}
    plan = spark.createDataFrame(
        [(n, k, runs[k]) for n, k in enumerate(totals)],
        "__number bigint, __source string, __runs int",
    )
    placed = placed.join(F.broadcast(plan), placed["source"].cast("string").eqNullSafe(F.col("__source")))
    # Runs are ranges of mix_order, so running sums go on from one to the next.
    run = F.floor((F.shiftrightunsigned("mix_order", 33).cast("double") / 2**31) * F.col("__runs")).cast("int")
    placed = placed.withColumn("__run", run)
    sums = placed.groupBy("__number", "__run").agg(F.sum("__size").alias("__sum"))
    earlier = Window.partitionBy("__number").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("__number", "__run", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__start"))
    unsigned = F.shiftrightunsigned("mix_order", 1)
    inside = Window.partitionBy("__number", "__run").orderBy(unsigned, "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    before = F.sum("__size").over(inside) - F.col("__size")
    block = F.floor((F.col("__start") + F.col("__before")) / F.lit(block_bytes)).cast("long")
    return (
        placed.withColumn("__before", before)
        .join(starts, ["__number", "__run"])
        .withColumn("mix_block", block)
        .join(schedule, ["__number", "mix_block"])
        .withColumn("mix_order", unsigned)
        .select(*docs.columns, "mix_block", "mix_slot", "mix_order")
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a stream that mixes all sources, small ones weighted up."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", text_bytes("text").alias("size"))
    return mix_sources(docs)
