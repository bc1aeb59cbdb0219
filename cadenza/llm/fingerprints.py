"""Near duplicates by SimHash: fingerprints within a few bits of each other, found with BK-trees.

1. Every text gets a 64-bit fingerprint of its word shingles; similar texts
   differ in few bits.
2. The bits are cut into ``radius + 2`` blocks.  Two fingerprints within the
   radius agree in two blocks at least, so every fingerprint goes to one shard
   for each pair of blocks, named by its bits there, and close ones meet.
3. Each shard is a BK-tree: a child hangs on the edge that is labelled with its
   Hamming distance to the parent, and a search follows only the edges whose
   label is within the radius of its own distance.  A shard that outgrows one
   task is cut into parts, and the tree of each part is sent to the others.
4. A shard returns one tie for each fingerprint, to the least one it is linked
   with, never the pairs.  Ties make the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.components import connected_components
from cadenza.sources.tables import read_table, small_enough, stored

# Shingles whose bits are counted at once.
CHUNK = 32_768
# Fingerprints of one part of a shard, on average.
PART = 4_000


def _shingle_hashes(text: bytes, size: int, seed: int) -> Iterator[list[int]]:
    """XXH64 of every run of ``size`` words, in lists of at most ``CHUNK``."""
    words = text.lower().split()
    if not words:
        return
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.r_[0, ends[:-1] + 1]
    if len(words) > size:
        starts, ends = starts[: len(words) - size + 1], ends[size - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    for at in range(0, len(starts), CHUNK):
        spans = zip(starts[at : at + CHUNK].tolist(), ends[at : at + CHUNK].tolist())
        yield [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans]


def _bits(hashes: list[int]) -> np.ndarray:
    return np.unpackbits(np.array(hashes, dtype=">u8").view(np.uint8).reshape(-1, 8), axis=1)


def _majorities(counts: list[np.ndarray], sizes: list[int]) -> np.ndarray:
    """Fingerprints whose bits are set in over half of the hashes, as signed 64-bit numbers."""
    if not counts:
        return np.zeros(0, dtype=np.int64)
    majority = 2 * np.vstack(counts).astype(np.int64) > np.array(sizes)[:, None]
    return np.packbits(majority, axis=1).view(">u8").ravel().astype(np.uint64).view(np.int64)


def fingerprints_of(texts: list[bytes | None], size: int = 4, seed: int = 42) -> np.ndarray:
    """The fingerprint of every text; 0 for one without words."""
    out = np.zeros(len(texts), dtype=np.int64)
    found, counts, sizes = [], [], []
    waiting: list[int] = []
    starts: list[int] = []

    def count_waiting() -> None:
        if waiting:
            counts.append(np.add.reduceat(_bits(waiting), starts, axis=0, dtype=np.int32))
            waiting.clear()
            starts.clear()

    for at, text in enumerate(texts):
        chunks = list(_shingle_hashes(text or b"", size, seed)) if len(text or b"") < CHUNK else _shingle_hashes(text, size, seed)
        if isinstance(chunks, list):
            if chunks:
                found.append(at)
                sizes.append(len(chunks[0]))
                starts.append(len(waiting))
                waiting.extend(chunks[0])
                if len(waiting) >= CHUNK:
                    count_waiting()
            continue
        # A long text is counted by itself, chunk by chunk.
        count_waiting()
        total, n = np.zeros(64, dtype=np.int64), 0
        for hashes in chunks:
            total += _bits(hashes).sum(axis=0, dtype=np.int64)
            n += len(hashes)
        if n:
            found.append(at)
            sizes.append(n)
            counts.append(total[None, :])
    count_waiting()
    out[found] = _majorities(counts, sizes)
    return out


def _fingerprint_batches(size: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            for at in range(0, len(texts), 1_000):
                part = texts.slice(at, 1_000).to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(at, 1_000), pa.array(fingerprints_of(part, size, seed))], ["doc_id", "fingerprint"]
                )

    return run


def distance_of(a: int, b: int) -> int:
    """Number of differing bits of two signed 64-bit numbers."""
    return ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count()


class HammingTree:
    """A BK-tree of 64-bit values: every child hangs on an edge labelled with its distance to the parent."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.edges: list[dict[int, int]] = []

    def add(self, value: int) -> int:
        """The place of ``value``, which is added if the tree lacks it."""
        at = 0
        while at < len(self.values):
            distance = distance_of(self.values[at], value)
            if not distance:
                return at
            at = self.edges[at].setdefault(distance, len(self.values))
        self.values.append(value)
        self.edges.append({})
        return at

    def within(self, value: int, radius: int) -> Iterator[int]:
        """Places of all values at most ``radius`` bits from ``value``."""
        open_places = [0] if self.values else []
        while open_places:
            at = open_places.pop()
            distance = distance_of(self.values[at], value)
            if distance <= radius:
                yield at
            edges = self.edges[at]
            if edges:
                open_places += [child for label, child in edges.items() if abs(label - distance) <= radius]


def ties_of(tree_values: list[int], searched: list[int], radius: int) -> list[tuple[int, int]]:
    """(value, least value that links lead to) for the values linked to others.

    ``searched`` is looked up in the tree of ``tree_values``; when it is empty,
    the values of the tree are looked up among themselves.
    """
    tree = HammingTree()
    leader: dict[int, int] = {}

    def top(v: int) -> int:
        while leader.setdefault(v, v) != v:
            leader[v] = leader[leader[v]]
            v = leader[v]
        return v

    def search(value: int) -> None:
        for at in tree.within(value, radius):
            a, b = top(value), top(tree.values[at])
            if a != b:
                leader[max(a, b)] = min(a, b)

    for value in tree_values:
        if not searched:
            search(value)
        tree.add(value)
    for value in searched:
        search(value)
    return [(v, top(v)) for v in list(leader) if top(v) != v]


def _shard_ties(radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ties: list[tuple[int, int]] = []
            for tree, searched in zip(batch["tree"].to_pylist(), batch["searched"].to_pylist()):
                ties += ties_of(tree, searched, radius)
            values, others = zip(*ties) if ties else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int64()), pa.array(others, pa.int64())], ["value", "other"])

    return run


def _block_masks(blocks: int) -> list[int]:
    """For every two of ``blocks`` blocks of the 64 bits, the mask of their bits as a signed number."""
    cuts = [round(64 * k / blocks) for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    both = [a | b for a, b in combinations(masks, 2)]
    return [m - (1 << 64) if m >> 63 else m for m in both]


def close_values(values: DataFrame, radius: int = 4, part: int = PART) -> DataFrame:
    """``value, other``: ties that connect all distinct 64-bit ``value`` within ``radius`` bits of each other."""
    masks = _block_masks(radius + 2)
    shards = F.posexplode(F.array(*[F.col("value").bitwiseAND(F.lit(m)) for m in masks])).alias("pair", "bits")
    keyed = values.select("value", shards)
    large = keyed.groupBy("pair", "bits").agg(F.ceil(F.count(F.lit(1)) / part).cast("int").alias("parts")).where("parts > 1")
    keyed = keyed.join(small_enough(stored(large, "large-shards"), 1_000_000), ["pair", "bits"], "left")
    keyed = keyed.withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("value"), F.col("parts")).cast("int")
    tiles = keyed.withColumn("own", own).withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    tiles = tiles.withColumns({"a": F.least("own", "with"), "b": F.greatest("own", "with")})
    # The first part of a tile is its tree; a part alone is searched in itself.
    tiles = tiles.groupBy("pair", "bits", "a", "b").agg(
        F.sort_array(F.collect_list(F.when(F.col("own") == F.col("a"), F.col("value")))).alias("tree"),
        F.collect_list(F.when(F.col("own") != F.col("a"), F.col("value"))).alias("searched"),
    )
    tiles = tiles.where(F.size("tree") + F.size("searched") > 1).select("tree", "searched")
    return tiles.mapInArrow(_shard_ties(radius), "value bigint, other bigint").distinct()


def similar_fingerprints(docs: DataFrame, radius: int = 4, shingle: int = 4, seed: int = 42, part: int = PART) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for each row of ``docs`` (``doc_id``, ``text``).

    Texts are read with A-Z in lower case; words are runs of characters other
    than blanks and tab to carriage return.  A text of fewer than ``shingle``
    words has one shingle, and one without words, or NULL, the fingerprint 0,
    which links like any other.  Fingerprints link when they differ in at most
    ``radius`` bits; ``component_id`` is the least ``doc_id`` that links lead
    to, NULL where no document of the component has an id.  Repeated rows stay.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    marked = docs.select("doc_id", "text").mapInArrow(_fingerprint_batches(shingle, seed), f"doc_id {id_type}, fingerprint bigint")
    marked = stored(marked, "fingerprints")
    values = stored(marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    parts = connected_components(close_values(values.select("value"), radius, part), "value", "other")
    named = values.join(parts.withColumnRenamed("vertex", "value"), "value", "left").withColumn("component", F.coalesce("component", "value"))
    ids = named.groupBy("component").agg(F.min("least").alias("component_id"))
    named = named.join(ids, "component").select(F.col("value").alias("fingerprint"), "component_id")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint, as 16 hexadecimal digits, and the component of every document."""
    found = similar_fingerprints(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
