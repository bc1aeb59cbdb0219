"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by the hash of their text, then by a hash of their id,
so equal texts stand together.  Shard borders are found without sorting:
Spark counts the exact bytes of each key range, the ranges holding a border
are probed again at a finer step, and so on until every border is within the
tolerance.  Only then do the documents move, once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import read_table, stored

# Bits of the 128-bit key that one round of counting resolves.
ROUND_BITS = 10
# Documents numbered together in one task, on average.
ROWS_PER_RUN = 50_000


def text_bytes(text: str) -> Column:
    """UTF-8 bytes of a text plus one for its separator; a NULL text has none of its own."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _prefix(bits: int) -> tuple[Column, Column]:
    """The leading ``bits`` of the key as a pair of numbers, one for each half."""
    high, low = (F.col(c).bitwiseXOR(F.lit(-(2**63))) for c in ("__group", "__member"))
    return (
        F.shiftrightunsigned(high, 64 - bits) if bits < 64 else high,
        F.shiftrightunsigned(low, 128 - bits) if 64 < bits < 128 else low if bits == 128 else F.lit(0).cast("long"),
    )


def _pair(prefix: int, bits: int) -> tuple[int, int]:
    """``prefix`` as ``_prefix`` shows it: signed 64-bit halves."""
    high, low = (prefix, 0) if bits <= 64 else (prefix >> (bits - 64), prefix & ((1 << (bits - 64)) - 1))
    return tuple(x - 2**64 if x >= 2**63 else x for x in (high, low))


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Borders between shards as 128-bit keys, from exact byte counts.

    ``keys`` has ``__group``, ``__member`` (64-bit hashes) and ``__size``.  A
    border is final when the bytes below it differ from its share by at most
    ``tolerance`` of a shard, or when only one row, or rows with equal keys,
    are left between the candidates.
    Each round brings at most ``(shards - 1) * 2 ** ROUND_BITS`` counts to
    the driver, whatever the input holds.
    """
    total = keys.agg(F.sum("__size")).first()[0] or 0
    final: dict[int, int] = {}
    # Border number -> (key prefix that holds it, bytes below that prefix).
    open_borders = {k: (0, 0) for k in range(1, shards)} if total else {}
    bits = 0
    while open_borders:
        held = sorted({prefix for prefix, _ in open_borders.values()})
        rows = keys
        if bits:
            high, low = _prefix(bits)
            here = F.lit(False)
            for p in held:
                h, m = _pair(p, bits)
                here = here | ((high == F.lit(h)) & (low == F.lit(m)))
            rows = keys.where(here)
        step = min(ROUND_BITS, 128 - bits)
        bits += step
        high, low = _prefix(bits)
        counts = defaultdict(list)
        for h, m, size, n in rows.groupBy(high.alias("h"), low.alias("m")).agg(F.sum("__size"), F.count(F.lit(1))).collect():
            key = h % 2**64 if bits <= 64 else ((h % 2**64) << (bits - 64)) | (m % 2**64)
            counts[key >> step].append((key, size, n))
        for k, (prefix, below) in list(open_borders.items()):
            target = total * k / shards
            for key, size, n in sorted(counts[prefix]):
                if below + size >= target:
                    break
                below += size
            before, after = target - below, below + size - target
            if min(before, after) <= tolerance * total / shards or n == 1 or bits == 128:
                final[k] = (key if before <= after else key + 1) << (128 - bits)
                del open_borders[k]
            else:
                open_borders[k] = (key, below)
    return [final[k] for k in sorted(final)]


def shard_by_bytes(
    docs: DataFrame,
    shards: int = 16,
    tolerance: float = 0.0005,
    size: Column | None = None,
    group: Column | None = None,
    member: Column | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """``docs`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    ``size`` is what to balance (default: the bytes of ``text``), ``group`` a
    64-bit hash whose equal values should stand together (default: of
    ``text``) and ``member`` one that tells the rows of a group apart
    (default: of ``doc_id``).  A group is split only where a border falls
    inside it, so a text copied very often still fills several shards evenly.

    ``order`` names columns that the slots of each shard follow, the first of
    them a whole number from 0.  Without it, groups stand together.

    NULL texts count as empty and are a group.  Repeated rows each get a slot.
    An empty table gives an empty result.  Existing columns named ``shard`` or
    ``slot`` are replaced.  Runs of a shard are numbered in parallel; only one
    row count for each run of about ``ROWS_PER_RUN`` documents is broadcast.
    """
    keyed = docs.drop("shard", "slot").withColumns(
        {
            "__size": size if size is not None else text_bytes("text"),
            "__group": group if group is not None else F.xxhash64("text"),
            "__member": member if member is not None else F.xxhash64("doc_id"),
        }
    )
    keys = stored(keyed.select("__size", "__group", "__member", *order[:1]), "shard-keys")
    shard = F.lit(0)
    for border in find_splitters(keys, shards, tolerance):
        if border >> 128:
            continue
        high, low = (x - 2**63 for x in (border >> 64, border & (2**64 - 1)))
        above = (F.col("__group") > high) | ((F.col("__group") == high) & (F.col("__member") >= low))
        shard = shard + above.cast("int")
    runs = max(1, round(keys.count() / shards / ROWS_PER_RUN))
    if order:
        # Runs are ranges of the order, so slots go on from one to the next.
        last = keys.agg(F.max(order[0])).first()[0] or 0
        run = F.floor(F.col(order[0]) / (last + 1) * runs).cast("int")
    else:
        run = F.pmod(F.xxhash64("__member", "__group"), F.lit(runs)).cast("int")
    counts = keys.groupBy(shard.alias("shard"), run.alias("__run")).agg(F.count(F.lit(1)).alias("__n"))
    earlier = Window.partitionBy("shard").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "__run", F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__start"))
    inside = Window.partitionBy("shard", "__run").orderBy(*order, "__group", "__member")
    return (
        keyed.withColumns({"shard": shard, "__run": run})
        .withColumn("slot", F.row_number().over(inside).cast("long") - 1)
        .join(F.broadcast(starts), ["shard", "__run"])
        .withColumn("slot", F.col("slot") + F.col("__start"))
        .select(*docs.drop("shard", "slot").columns, "shard", "slot")
    )


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt over 16 shards of nearly equal bytes, with the size and checksum of each text."""
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        text_bytes("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    placed = shard_by_bytes(docs, 16, size=F.col("size"), group=F.col("text_hash"))
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int").alias("shard"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
