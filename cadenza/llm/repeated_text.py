"""Passages that occur earlier in the corpus, removed to the byte.

A byte goes if it lies in a ``WINDOW``-byte string that also starts earlier:
in a document with a smaller id, or further up in the same document.

The method is prefix-free parsing.  Rolling-hash triggers cut every text into
overlapping phrases: a position is a trigger when its 16-byte hash is the
least within some window, so every window has one, and equal windows have the
same.  All windows with the same trigger make a phrase.

1. The phrases of the corpus are parsed into a dictionary: of equal phrases,
   only the first is looked at again, and the others are repeated entirely.
   Text that is copied often therefore costs little.
2. Different phrases can only share a window if they share the trigger.  Such
   phrases are cut into blocks of neighbouring windows, placed by the trigger,
   and these can only share a window if they share the bytes common to all
   windows of the block.
3. Only the suffixes of the dictionary that start in such blocks are ranked,
   on their first ``WINDOW`` bytes; equal ones are put in corpus order.

Before each shuffle every task leaves out what it can settle by itself, so a
passage found in very many documents reaches the shuffle once for each batch
of documents, not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.batches import Texts, mix, range_hashes, slices
from cadenza.sources.tables import read_table, small_enough, stored

WINDOW = 100
TRIGGER = 16
BLOCK = 8
# Ids with more than one text that are broadcast; beyond that they are joined by a shuffle.
MAX_TWINS = 1_000_000
_ODD = np.random.default_rng(77).integers(1, 2**63, size=8, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))
# What is known of a phrase when it leaves its task.
OPEN, CHECK, COVERED, MARKER = 0, 1, 2, 3


def trigger_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``TRIGGER`` bytes from every position on, built from runs of half the length."""
    h, length = _BYTES[data], 1
    while length < TRIGGER:
        h = h[:-length] * _ODD[length.bit_length()] + h[length:]
        h ^= h >> np.uint64(31)
        length *= 2
    return mix(h)


def phrases(t: Texts) -> tuple[np.ndarray, ...]:
    """(document, first window, number of windows, trigger place, trigger hash, phrase hash) of the phrases of a slice.

    Windows are counted by their first byte, from the start of the slice;
    the trigger from the first window.
    """
    none = tuple(np.zeros(0, dtype=k) for k in (np.int64, np.int64, np.int64, np.int64, np.uint64, np.uint64))
    if len(t.data) < WINDOW:
        return none
    hashes = trigger_hashes(t.data)
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    # The place in the low bits makes the first of equal hashes the least.
    least = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    reach = WINDOW - TRIGGER + 1
    span = 1
    while 2 * span <= reach:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    least = np.minimum(least[: len(least) - (reach - span)], least[reach - span :])
    trigger = (least & places).astype(np.int64)
    valid = np.zeros(len(trigger) + 1, dtype=np.int32)
    full = np.flatnonzero(np.diff(t.offsets) >= WINDOW)
    np.add.at(valid, t.offsets[full], 1)
    np.add.at(valid, t.offsets[full + 1] - WINDOW + 1, -1)
    start = np.flatnonzero(np.cumsum(valid[:-1]))
    if not len(start):
        return none
    new = np.r_[True, (np.diff(start) > 1) | (np.diff(trigger[start]) != 0)]
    new[1:] |= np.isin(start[1:], t.offsets)
    first = np.flatnonzero(new)
    count = np.diff(np.r_[first, len(start)])
    begin = start[first]
    doc = np.searchsorted(t.offsets, begin, side="right") - 1
    return doc, begin, count, trigger[begin] - begin, hashes[trigger[begin]], range_hashes(t.data, begin, begin + count + WINDOW - 1)


def _ranks(batch: pa.RecordBatch) -> np.ndarray:
    """Corpus order of the rows of a batch by id and twin; equal for repeated rows."""
    ids = batch["doc_id"].fill_null(-(2**63)).to_numpy(zero_copy_only=False)
    keys = np.rec.fromarrays([ids, batch["twin"].to_numpy(zero_copy_only=False)])
    return np.unique(keys, return_inverse=True)[1].ravel()


def _runs(row: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join windows that follow on each other in a document."""
    order = np.lexsort((start, row))
    row, start, count = row[order], start[order], count[order]
    if not len(row):
        return row, start, count
    first = np.flatnonzero(np.r_[True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + count[:-1])])
    return row[first], start[first], np.add.reduceat(count, first)


def _rows(batch: pa.RecordBatch, kind: int, row, start, count, at=None, a=None, b=None) -> pa.RecordBatch:
    """Result rows; those that compete with no others get keys that spread them evenly."""
    if a is None:
        ids = batch["doc_id"].fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)[row]
        a, b = mix(ids * _ODD[6] + start.astype(np.uint64)), np.zeros(len(row), dtype=np.uint64)
    columns = [
        pa.array(a.view(np.int64)),
        pa.array(b.view(np.int64)),
        batch["doc_id"].take(pa.array(row)),
        batch["twin"].take(pa.array(row)),
        pa.array(start.astype(np.int64)),
        pa.array(count.astype(np.int64)),
        pa.array((np.zeros(len(row)) if at is None else at).astype(np.int32)),
        pa.array(np.full(len(row), kind, dtype=np.int32)),
    ]
    return pa.RecordBatch.from_arrays(columns, ["a", "b", "doc_id", "twin", "start", "n", "at", "kind"])


ROWS = "a bigint, b bigint, doc_id bigint, twin bigint, start bigint, n bigint, at int, kind int"


def _settle(batch: pa.RecordBatch, row, start, count, at, a, b) -> Iterator[pa.RecordBatch]:
    """Keep the first of the equal entries of a batch; what comes later in the corpus is covered.

    Entries that differ but share ``a`` are marked to be checked, and one
    marker for ``a`` tells the other batches.
    """
    rank = _ranks(batch)[row]
    order = np.lexsort((start, rank, b, a))
    row, start, count, at, a, b, rank = (x[order] for x in (row, start, count, at, a, b, rank))
    same = np.r_[False, (a[1:] == a[:-1]) & (b[1:] == b[:-1])][: len(a)]
    first = np.flatnonzero(~same)
    of = np.repeat(first, np.diff(np.r_[first, len(a)]))
    later = same & ((rank != rank[of]) | (start != start[of]))
    yield _rows(batch, COVERED, *_runs(row[later], start[later], count[later]))
    row, start, count, at, a, b = (x[first] for x in (row, start, count, at, a, b))
    twin = a[1:] == a[:-1]
    shared = (np.r_[twin, False] | np.r_[False, twin])[: len(a)]
    yield _rows(batch, CHECK, row[shared], start[shared], count[shared], at[shared])
    heads = np.flatnonzero(shared & np.r_[True, ~twin][: len(a)])
    yield _rows(batch, MARKER, *(x[heads] for x in (row, start, count, at, a, b)))
    yield _rows(batch, OPEN, *(x[~shared] for x in (row, start, count, at, a, b)))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for t in slices(batch["text"]):
            doc, begin, *rest = phrases(t)
            found.append((doc + t.first, begin - t.offsets[doc], *rest))
        if found:
            yield from _settle(batch, *(np.concatenate(x) for x in zip(*found)))


def _blocks(t: Texts, doc, start, count, at) -> tuple[np.ndarray, ...]:
    """The listed phrases cut into blocks of windows, with hashes of the common bytes and of all bytes.

    Blocks are counted from the trigger, so equal windows stand at the same
    place of their blocks, even where a phrase has only a part of a block.
    """
    last, first = (at - count + 1) // BLOCK, at // BLOCK
    n = first - last + 1
    phrase = np.repeat(np.arange(len(n)), n)
    block = last[phrase] + np.arange(len(phrase)) - np.repeat(np.cumsum(n) - n, n)
    trigger = (start + at)[phrase]
    nearest = trigger - BLOCK * block
    begin = np.maximum(start[phrase], nearest - BLOCK + 1)
    end = np.minimum((start + count)[phrase] - 1, nearest)
    doc = doc[phrase]
    base = t.offsets[doc]
    common = range_hashes(t.data, base + nearest, base + nearest - BLOCK + 1 + WINDOW)
    return doc, begin, end - begin + 1, np.zeros(len(doc), dtype=np.int64), common, range_hashes(t.data, base + begin, base + end + WINDOW)


def _suffixes(t: Texts, doc, start, count, at) -> tuple[np.ndarray, ...]:
    """The windows of the listed blocks one by one, with two hashes of their bytes."""
    part = np.repeat(np.arange(len(count)), count)
    begin = start[part] + np.arange(len(part)) - np.repeat(np.cumsum(count) - count, count)
    doc = doc[part]
    place = begin + t.offsets[doc]
    half = place + WINDOW // 2
    whole = range_hashes(t.data, place, place + WINDOW)
    halves = mix(range_hashes(t.data, place, half) * _ODD[6] + range_hashes(t.data, half, place + WINDOW))
    one = np.ones(len(doc), dtype=np.int64)
    return doc, begin, one, one, mix(whole * _ODD[7] + halves), halves


def _finer(cut):
    """Cut the runs of windows in the column ``checks`` of each text by ``cut``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            lists = batch["checks"]
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            listed = [lists.flatten().field(k).to_numpy() for k in ("start", "n", "at")]
            for t in slices(batch["text"]):
                n = len(t.offsets) - 1
                part = slice(ends[t.first], ends[t.first + n])
                doc = np.repeat(np.arange(n), np.diff(ends[t.first : t.first + n + 1]))
                doc, *rest = cut(t, doc, *(x[part].astype(np.int64) for x in listed))
                found.append((doc + t.first, *rest))
            if found:
                yield from _settle(batch, *(np.concatenate(x) for x in zip(*found)))

    return run


def _judged(entries: DataFrame) -> DataFrame:
    """``doc_id, twin, marks``: runs of windows to be cut finer, and those that occur earlier.

    Both kinds are in one column, so that the steps that need one or the
    other share a single shuffle.
    """
    place = F.struct("doc_id", "twin", "start")
    group, equal = Window.partitionBy("a"), Window.partitionBy("a", "b")
    rivals = F.when(F.col("kind").isin(OPEN, MARKER), F.col("b"))
    # The window over ``a`` comes first: its shuffle also brings equal entries together.
    seen = entries.withColumns(
        {"least": F.min(rivals).over(group), "most": F.max(rivals).over(group), "marked": F.max(F.col("kind")).over(group) == MARKER}
    )
    seen = seen.withColumn("first", F.min(F.when(F.col("kind") == OPEN, place)).over(equal))
    state = F.when(F.col("kind") != OPEN, F.col("kind")).when(place > F.col("first"), COVERED)
    state = state.when(F.col("marked") | (F.col("least") != F.col("most")), CHECK)
    seen = seen.withColumn("state", state).where(F.col("state").isin(CHECK, COVERED))
    return seen.groupBy("doc_id", "twin").agg(F.collect_list(F.struct("start", "n", "at", "state")).alias("marks"))


def _with_state(state: int) -> Column:
    return F.filter("marks", lambda m: m["state"] == state)


def _same_document(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["__id"]) & (a["twin"] == b["__twin"])


def _renamed(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed({"doc_id": "__id", "twin": "__twin"})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, twin, removed`` for documents with repeated bytes.

    ``docs`` has ``doc_id``, ``twin`` (a number that tells different texts
    with one id apart) and ``text``.  ``removed`` lists the maximal repeated
    runs as ``start, end`` byte positions, the end exclusive.
    """
    marks = stored(_judged(docs.mapInArrow(_parse, ROWS)), "phrases")
    covered = marks.select("doc_id", "twin", F.inline(_with_state(COVERED)))
    for cut in (_blocks, _suffixes):
        checks = _renamed(marks.select("doc_id", "twin", _with_state(CHECK).alias("checks")).where(F.size("checks") > 0))
        texts = docs.join(checks, _same_document(docs, checks)).select("doc_id", "twin", "text", "checks")
        marks = _judged(texts.mapInArrow(_finer(cut), ROWS))
        covered = covered.unionByName(marks.select("doc_id", "twin", F.inline(_with_state(COVERED))))
    runs = covered.groupBy("doc_id", "twin").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("start") + F.col("n") + (WINDOW - 1)).alias("end")))).alias("runs")
    )
    return runs.select("doc_id", "twin", _merged("runs").alias("removed"))


def _merged(runs: str) -> Column:
    """Sorted ``start, end`` runs with overlapping and touching ones joined."""
    kind = "array<struct<start:bigint,end:bigint>>"

    def add(a: Column, r: Column) -> Column:
        joins = r["start"] <= a["end"]
        return F.struct(
            F.when(joins, a["done"]).otherwise(F.concat(a["done"], F.array(F.struct(a["start"].alias("start"), a["end"].alias("end"))))).alias("done"),
            F.when(joins, a["start"]).otherwise(r["start"]).alias("start"),
            F.when(joins, F.greatest(a["end"], r["end"])).otherwise(r["end"]).alias("end"),
        )

    first = F.struct(F.array().cast(kind).alias("done"), F.get(runs, F.lit(0))["start"].alias("start"), F.get(runs, F.lit(0))["end"].alias("end"))
    return F.aggregate(runs, first, add, lambda a: F.concat(a["done"], F.array(F.struct(a["start"].alias("start"), a["end"].alias("end")))))


def strip_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, text, removed, kept``: every row with its repeated runs and the bytes that remain.

    ``doc_id`` is a whole number; NULL comes before all others.  A NULL text
    is empty.  Rows that repeat an id and its text are one document, and each
    gets its result; texts that share an id come in the order of a hash.
    ``kept`` is binary, since a cut may fall inside a character.
    """
    whole = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.xxhash64("text")
    several = whole.groupBy("doc_id").agg(F.min(digest).alias("least"), F.max(digest).alias("most")).where("least < most")
    several = small_enough(several.select(F.col("doc_id").alias("__several")), MAX_TWINS)
    whole = whole.join(several, F.col("doc_id").eqNullSafe(F.col("__several")) & F.col("doc_id").isNotNull(), "left")
    whole = whole.select("doc_id", F.when(F.col("__several").isNotNull() | F.col("doc_id").isNull(), digest).otherwise(0).alias("twin"), "text")
    spans = _renamed(repeated_spans(whole))
    joined = whole.join(spans, _same_document(whole, spans), "left").select("doc_id", "text", "removed")
    # What is kept lies between the end of one run and the start of the next.
    data = F.col("text").cast("binary")
    ends = F.concat(F.array(F.lit(0).cast("long")), F.transform("removed", lambda r: r["end"]))
    starts = F.concat(F.transform("removed", lambda r: r["start"]), F.array(F.octet_length("text").cast("long")))
    pieces = F.zip_with(ends, starts, lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string"))
    kept = F.when(F.col("removed").isNull(), data).otherwise(F.array_join(pieces, "").cast("binary"))
    none = F.array().cast("array<struct<start:bigint,end:bigint>>")
    return joined.select("doc_id", "text", F.coalesce("removed", none).alias("removed"), kept.alias("kept"))


def strip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes and a digest of every document without its repeated passages."""
    stripped = strip_repeats(read_table(spark, tables_dir, "documents"))
    size = F.octet_length("text").cast("long")
    return stripped.select(
        "doc_id",
        size.alias("n_bytes"),
        (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
