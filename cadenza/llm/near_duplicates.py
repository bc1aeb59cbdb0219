"""Join of documents with similar word n-grams: banded MinHash candidates, checked on the full sets.

1. Every text gets a MinHash signature of its word 5-grams, cut into bands.
   Band and row counts follow from the similarity and the recall asked for.
2. Equal texts become one class, and classes are shuffled on their band
   hashes.  In each bucket every class is tied to the least one only, so a
   bucket of n classes gives n rows, not n * n.
3. Ties make groups of candidates.  The full n-gram sets of a group meet in
   tiles of bounded size: a large group is cut into parts, and every pair of
   parts is a tile of its own on some executor.  As each part is copied to many
   tiles, its sets travel as their differences from the set of the group's
   least class, which for near copies are small.
4. In a tile, exact intersections of all its pairs come from one sparse
   product of the n-gram table with itself; only counts and one tie for each
   class, to the least one it is connected with, leave the tile, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.batches import gram_hashes, slices, words
from cadenza.operators.components import connected_components
from cadenza.sources.tables import read_table, stored

# n-grams of one part of a tile, and documents in it, at most on average.
PART_GRAMS = 2_000_000
PART_TEXTS = 1_500
# Cells of the dense blocks that a tile is multiplied in.
BLOCK_CELLS = 8_000_000


def bands_for(similarity: float, recall: float, chance: float = 0.25) -> tuple[int, int]:
    """(bands, rows): the fewest rows that keep pairs of half the similarity apart, with bands enough for the recall.

    A pair of similarity s shares a band with probability
    1 - (1 - s ** rows) ** bands.  That is at least ``recall`` at
    ``similarity``; rows are added until it is at most ``chance`` at five
    eighths of it.
    """
    rows = 1
    while True:
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows)) if similarity < 1 else 1
        if 1 - (1 - (similarity * 0.625) ** rows) ** bands <= chance:
            return bands, rows
        rows += 1


def signatures(grams: np.ndarray, starts: np.ndarray, ends: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """Band hashes of each document's n-grams ``grams[start:end]``, as a (documents, bands) table."""
    factors = np.random.default_rng(911).integers(0, 2**31, size=bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    high, low = (grams >> np.uint64(32)).astype(np.uint32), grams.astype(np.uint32)
    least = np.full((len(starts), bands * rows), 2**32 - 1, dtype=np.uint32)
    for d, (a, b) in enumerate(zip(starts, ends)):
        for at in range(a, b, 2048):
            part = slice(at, min(b, at + 2048))
            hashed = (high[part] * factors[:, None]) ^ (low[part] * factors[::-1, None] >> np.uint32(7))
            np.minimum(least[d], hashed.min(axis=1), out=least[d])
    weights = np.random.default_rng(912).integers(1, 2**63, size=rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return (least.reshape(len(starts), bands, rows).astype(np.uint64) * weights).sum(axis=2, dtype=np.uint64).astype(np.int64)


def _signature_batches(bands: int, rows: int, ngram: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in slices(batch["text"]):
                doc, grams = gram_hashes(t, words(t), ngram)
                numbers = np.arange(len(t.offsets) - 1)
                starts, ends = np.searchsorted(doc, numbers), np.searchsorted(doc, numbers, side="right")
                table = signatures(grams, starts, ends, bands, rows)
                part = batch.slice(t.first, len(numbers))
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"],
                        part["class"],
                        pa.array(ends - starts),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(numbers) + 1) * bands, pa.int32()), pa.array(table.ravel())),
                    ],
                    ["doc_id", "class", "n_grams", "bands"],
                )

    return run


def text_class(text: str) -> Column:
    """A 128-bit digest that equal texts share; NULL counts as empty."""
    return F.md5(F.coalesce(F.col(text), F.lit("")))


def _sets(ngram: int):
    """Arrow batches of texts to their distinct n-gram hashes, sorted, as packed 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for t in slices(batch["text"]):
                doc, grams = gram_hashes(t, words(t), ngram)
                cuts = np.searchsorted(doc, np.arange(len(t.offsets)))
                packed = pa.array([np.unique(grams[a:b]).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())
                part = batch.slice(t.first, len(packed)).drop_columns(["text"])
                yield pa.RecordBatch.from_arrays([*part.columns, packed], [*part.schema.names, "grams"])

    return run


def _differences(members: pd.DataFrame, least: pd.DataFrame) -> pd.DataFrame:
    """The sets of one part of a group as differences from that of the group's least class.

    With R the least class's set, ``grams`` holds what is in either set but not
    in both, and ``missing`` counts what of R is not in the member's own.
    """
    base = np.frombuffer(least["grams"].iloc[0], dtype=np.uint64)
    sets = [np.frombuffer(g, dtype=np.uint64) for g in members["grams"]]
    apart = [np.setxor1d(s, base, assume_unique=True) for s in sets]
    sizes = np.array([len(s) for s in sets])
    missing = (np.array([len(d) for d in apart]) - sizes + len(base)) // 2
    return members.assign(size=sizes, missing=missing, base=len(base), grams=[d.tobytes() for d in apart])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many values every two sets have in common, as a full table.

    Values that one set alone has are left out, and values that the same sets
    have are counted as one column with a weight; what remains is multiplied
    in dense blocks.
    """
    n = len(sets)
    of = np.repeat(np.arange(n), [len(s) for s in sets])
    values = np.concatenate(sets) if n else np.zeros(0, dtype=np.uint64)
    order = np.argsort(values, kind="stable")
    values, of = values[order], of[order]
    column = np.cumsum(np.r_[False, values[1:] != values[:-1]]) if len(values) else values.astype(np.int64)
    often = np.bincount(column) if len(values) else column
    keep = often[column] > 1 if len(values) else np.zeros(0, dtype=bool)
    column, of = column[keep], of[keep]
    out = np.zeros((n, n), dtype=np.float32)
    if not len(column):
        return out
    column = np.cumsum(np.r_[False, column[1:] != column[:-1]])
    # Columns with the same members have the same sum of random numbers.
    marks = np.random.default_rng(913).integers(0, 2**63, size=n, dtype=np.uint64)
    starts = np.flatnonzero(np.r_[True, column[1:] != column[:-1]])
    _, first, weight = np.unique(np.add.reduceat(marks[of], starts), return_index=True, return_counts=True)
    ends = np.r_[starts[1:], len(column)]
    step = max(1, BLOCK_CELLS // n)
    for at in range(0, len(first), step):
        block = np.zeros((n, len(first[at : at + step])), dtype=np.float32)
        for k, c in enumerate(first[at : at + step]):
            block[of[starts[c] : ends[c]], k] = 1
        out += (block * weight[at : at + step].astype(np.float32)) @ block.T
    return out


def least_linked(linked: np.ndarray) -> np.ndarray:
    """The least row that each row of a symmetric table of links leads to, by any number of links."""
    least = np.full(len(linked), -1)
    for start in range(len(linked)):
        if least[start] < 0:
            least[start] = start
            reached = np.array([start])
            while len(reached):
                reached = np.flatnonzero(linked[reached].any(axis=0) & (least < 0))
                least[reached] = start
    return least


def _link(tile: pd.DataFrame, similarity: float) -> pd.DataFrame:
    """Links among the classes of one group in one tile: ``class, other, links``.

    ``links`` counts the documents of other classes that are similar to the
    class; ``other`` is the least class that links inside the tile lead to,
    so classes that links connect stay connected by these ties alone.
    """
    tile = tile.sort_values("class")
    sets = [np.frombuffer(g, dtype=np.uint64) for g in tile["grams"]]
    size, missing = (tile[c].to_numpy(dtype=np.float64) for c in ("size", "missing"))
    # Two members share what of the least class's set neither misses, and of the differences what both have outside it.
    # What both miss was taken off twice and is in the shared differences once.
    shared = shared_counts(sets) + (tile["base"].iloc[0] - missing[:, None] - missing)
    linked = shared >= similarity * (size[:, None] + size - shared) - 1e-6
    part = tile["part"].to_numpy()
    if tile["tile_a"].iloc[0] != tile["tile_b"].iloc[0]:
        linked &= part[:, None] != part  # pairs inside a part belong to that part's own tile
    np.fill_diagonal(linked, False)
    links = linked @ tile["n_rows"].to_numpy(dtype=np.float64)
    names = tile["class"].to_numpy()
    return pd.DataFrame({"class": names, "other": names[least_linked(linked)], "links": links.astype(np.int64)})


def _present(keys: DataFrame, columns: list[str], n: int):
    """A filter for Arrow batches that keeps the rows whose ``columns`` are among the ``n`` rows of ``keys``, and a few others.

    The hashes of ``keys`` are bits of a table of 16 MB at most.  Rows whose hash
    meets a set bit by chance pass too, so an exact join has to follow.
    """
    size = 2 ** min(27, max(15, (16 * n).bit_length()))
    at = F.pmod(F.xxhash64(*columns), F.lit(size)) + 1
    marked = keys.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros((size // 2**15, 2**12), dtype=np.uint8)
    for row in marked.toLocalIterator():
        bits[row["bucket"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    bits = bits.ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch["at"].to_numpy()
            yield batch.drop_columns(["at"]).filter(pa.array((bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)))

    return run, F.pmod(F.xxhash64(*columns), F.lit(size)).alias("at")


def _link_tiles(similarity: float):
    def run(tiles: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([_link(t, similarity) for _, t in tiles.groupby(["group", "tile_a", "tile_b"], sort=False)])

    return run


def similar_documents(docs: DataFrame, similarity: float = 0.8, ngram: int = 5, recall: float = 0.999) -> DataFrame:
    """``doc_id, copy_id, class_id, n_links``: one row for each row of ``docs`` (``doc_id``, ``text``).

    ``n_links`` counts the other rows whose word n-gram sets have a Jaccard
    similarity of at least ``similarity``, copies included.  ``copy_id`` is
    the least id with the same text, ``class_id`` the least id that links
    lead to.

    Words are runs of non-space characters.  A text of fewer than ``ngram``
    words, but not none, has one n-gram: all its words.  NULL and empty texts
    are copies of each other; texts without words are similar to copies only.
    Links between equal texts are counted, not listed.
    """
    return _similar(docs, similarity, ngram, recall).select("doc_id", "copy_id", "class_id", "n_links")


def _similar(docs: DataFrame, similarity: float, ngram: int = 5, recall: float = 0.999) -> DataFrame:
    """``similar_documents`` with the text's own ``class`` and ``first_class``, that of the text with the least id in the group."""
    bands, rows = bands_for(similarity, recall)
    whole = docs.select("doc_id", text_class("text").alias("class"), F.coalesce("text", F.lit("")).alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = whole.mapInArrow(_signature_batches(bands, rows, ngram), f"doc_id {id_type}, class string, n_grams bigint, bands array<bigint>")
    marked = stored(marked, "signatures")
    classes = marked.groupBy("class").agg(F.min("doc_id").alias("copy_id"), F.count(F.lit(1)).alias("n_rows"), F.max("n_grams").alias("n_grams"))
    classes = stored(classes, "classes")

    hashes = marked.where("n_grams > 0").select("class", F.posexplode("bands").alias("band", "hash"))
    buckets = hashes.groupBy("band", "hash").agg(F.min("class").alias("least"), F.max("class").alias("most")).where("least < most")
    ties = hashes.join(buckets, ["band", "hash"]).where("class != least").select("class", "least").distinct()
    groups = connected_components(ties, "class", "least").select(F.col("vertex").alias("class"), F.col("component").alias("group"))

    members = groups.join(classes, "class")
    sizes = members.groupBy("group").agg(F.sum("n_grams").alias("grams"), F.count(F.lit(1)).alias("texts"))
    parts = F.ceil(F.greatest(F.col("grams") / PART_GRAMS, F.col("texts") / PART_TEXTS)).cast("int")
    members = stored(members.join(sizes.select("group", parts.alias("parts")), "group"), "candidates")
    n_grams, n_texts = members.agg(F.sum("n_grams"), F.count(F.lit(1))).first()
    bins = max(1, math.ceil((n_grams or 0) / PART_GRAMS)) * 4
    members = members.withColumn("part", F.pmod(F.xxhash64("class"), F.col("parts")).cast("int"))

    named = members.withColumnsRenamed({"class": "__class", "copy_id": "__copy"})
    columns = {"class": "string", "group": "string", "n_rows": "bigint", "parts": "int", "part": "int"}
    types = ", ".join(f"{k} {v}" for k, v in columns.items()) + ", grams binary"

    # Most texts are like no other, and leave before the texts are shuffled.
    keep, at = _present(members.select("class", F.col("copy_id").alias("doc_id")), ["class", "doc_id"], n_texts)
    candidates = stored(whole.select("*", at).mapInArrow(keep, whole.schema), "candidate-texts")

    def sets_of(members: DataFrame) -> DataFrame:
        texts = candidates.join(members, (F.col("class") == F.col("__class")) & F.col("doc_id").eqNullSafe(F.col("__copy")))
        return texts.select(*columns, "text").mapInArrow(_sets(ngram), types)

    small = sets_of(named.where("parts = 1"))
    small = small.withColumns({"size": F.expr("octet_length(grams) div 8"), "missing": F.lit(0).cast("bigint"), "base": F.lit(0).cast("bigint")})
    least = sets_of(named.where("parts > 1 AND __class = group")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    large = sets_of(named.where("parts > 1")).groupBy("group", "part").cogroup(least.groupBy("group", "part"))
    sets = small.unionByName(large.applyInPandas(_differences, f"{types}, size bigint, missing bigint, base bigint"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = sets.withColumn("other_part", other).withColumns(
        {"tile_a": F.least("part", "other_part"), "tile_b": F.greatest("part", "other_part")}
    )
    # Small groups share a task; each tile of a large one has its own.
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("group"), F.lit(bins))).otherwise(F.xxhash64("group", "tile_a", "tile_b"))
    tiles = tiles.select("class", "group", "n_rows", "part", "tile_a", "tile_b", "size", "missing", "base", "grams", task.alias("task"))
    linked = tiles.groupBy("task").applyInPandas(_link_tiles(similarity), "class string, other string, links bigint")
    linked = stored(linked, "links")

    joined = connected_components(linked, "class", "other").select(F.col("vertex").alias("class"), "component")
    totals = linked.groupBy("class").agg(F.sum("links").alias("links"))
    named = classes.join(joined, "class", "left").join(totals, "class", "left")
    component = F.coalesce("component", "class")
    least = named.groupBy(component.alias("component")).agg(
        F.min("copy_id").alias("class_id"), F.min(F.struct(F.col("copy_id").isNull(), "copy_id", "class")).getField("class").alias("first_class")
    )
    named = named.withColumn("component", component).join(least, "component")
    named = named.select("class", "copy_id", "class_id", "first_class", (F.col("n_rows") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return marked.select("doc_id", "class").join(named, "class")


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` with one row for each class of similar documents: the one with the least id.

    Of rows that repeat an id and its text, one stays.  Rows that share an id,
    or have none, are told apart by their texts.
    """
    kept = _similar(docs, similarity).where("class = first_class").select(F.col("class").alias("__kept"), F.col("copy_id").alias("__id")).distinct()
    rows = docs.withColumn("__class", text_class("text"))
    rows = rows.join(kept, (F.col("__class") == F.col("__kept")) & F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi")
    one = Window.partitionBy("__class").orderBy("doc_id")
    return rows.withColumn("__n", F.row_number().over(one)).where("__n = 1").drop("__n", "__class")


def link_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class and the number of links of every document."""
    return similar_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
