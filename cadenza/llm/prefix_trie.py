"""What conversations share at their beginnings: a prefix trie, summed up along its Euler tour.

Conversations that begin with the same turns can share the work on these turns
(prompt caching, packing of training rows).  Every distinct sequence of first
turns is a node of a trie, and a node's subtree says how many different
endings follow and what sharing saves.

1. Every turn gets a 128-bit key of all turns up to it, from running sums over
   its conversation.  Equal keys are one node.
2. Each node has an enter and an exit arc.  Enter leads to the first child's
   enter or to the node's own exit; exit leads to the next sibling's enter or
   to the parent's exit.  This chain of arcs is the Euler tour.
3. The tour is ranked without walking it: arcs are dealt out to tasks, each
   task joins the arcs that follow one another there into runs with running
   sums, and the runs are the arcs of the next level, until one task holds all
   that is left.  Then every level adds what stands before its runs.
4. What lies in a subtree is the running sum at the exit less that at the enter.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import small_enough, stored

# Arcs of the tour that one task joins.
TASK_ARCS = 50_000
# The children of one node are linked in so many separate rows, then end to end.
SIBLING_ROWS = 64

KEY = ["depth", "key_a", "key_b"]


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, position, digest, n_chars`` for every row of ``conversations`` (``conv_id, turn, role, text``).

    Positions count from 1 in the order of ``turn``, NULL first; rows that
    share a turn are ordered by their digest.  NULL roles and texts are empty.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    turns = conversations.select("conv_id", "turn", digest.alias("digest"), F.length(text).alias("n_chars"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "digest")
    return turns.select("conv_id", F.row_number().over(order).alias("position"), "digest", "n_chars")


def _prefixes(turns: DataFrame) -> DataFrame:
    """Turns with the key of all turns up to them, that of the turns before, and whether their conversation ends there."""
    marks = {"mark_a": F.xxhash64("position", "digest"), "mark_b": F.xxhash64("digest", "position")}
    order = Window.partitionBy("conv_id").orderBy("position")
    keyed = turns.withColumns(marks).select(
        "conv_id",
        F.col("position").alias("depth"),
        "n_chars",
        "mark_a",
        "mark_b",
        *(F.bit_xor(f"mark_{c}").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(f"key_{c}") for c in "ab"),
        F.lead("position").over(order).isNull().alias("ends"),
    )
    return keyed.select("conv_id", *KEY, "n_chars", "ends", *(F.col(f"key_{c}").bitwiseXOR(F.col(f"mark_{c}")).alias(f"up_{c}") for c in "ab"))


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by node and id to one row per node: SHA-256 of its ids, comma-joined.  Holds one batch at a time."""
    now, sha, done = None, hashlib.sha256(), []

    def finished() -> pa.RecordBatch:
        columns = list(zip(*done)) or [()] * 4
        types = (pa.int32(), pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*KEY, "ends_sha256"])

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch[k].to_numpy().astype(np.int64) for k in KEY])
        ids = batch["conv_id"].cast(pa.string()).to_pylist()
        starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
            key, part = tuple(keys[a].tolist()), ",".join(ids[a:b]).encode()
            if key == now:
                sha.update(b"," + part)
                continue
            if now is not None:
                done.append((*now, sha.hexdigest()))
            now, sha = key, hashlib.sha256(part)
        yield finished()
        done.clear()
    if now is not None:
        done.append((*now, sha.hexdigest()))
        yield finished()


def join_runs(arcs: np.ndarray, following: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chains among the given arcs: (first arc of its chain, sum of the weights before it, whether it ends the chain) for each arc.

    ``following`` names the next arc of each, which may be missing here.
    """
    n = len(arcs)
    order = np.argsort(arcs)
    at = np.minimum(np.searchsorted(arcs, following, sorter=order), n - 1)
    successor = np.where(arcs[order[at]] == following, order[at], -1)
    before = np.full(n, -1)
    inner = successor >= 0
    before[successor[inner]] = np.flatnonzero(inner)
    # Every step doubles the stretch that a sum covers.
    sums, first = weights.copy(), np.arange(n)
    while (open_arcs := np.flatnonzero(before >= 0)).size:
        to = before[open_arcs]
        sums[open_arcs] += sums[to]
        first[open_arcs] = first[to]
        before[open_arcs] = before[to]
    return arcs[first], sums - weights, ~inner


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not sum(b.num_rows for b in batches):
        return
    table = pa.Table.from_batches(batches)
    columns = {name: table[name].to_numpy() for name in table.column_names}
    weights = np.column_stack([columns["leaves"], columns["saved"]])
    first, before, last = join_runs(columns["arc"], columns["following"], weights)
    total = before + weights
    out = {"arc": columns["arc"], "first": first, "leaves_before": before[:, 0], "saved_before": before[:, 1], "last": last}
    out |= {"following": columns["following"], "leaves": total[:, 0], "saved": total[:, 1]}
    yield from pa.table(out).to_batches(max_chunksize=10_000)


RUN_COLUMNS = "arc bigint, first bigint, leaves_before bigint, saved_before bigint, last boolean, following bigint, leaves bigint, saved bigint"


def rank_tour(arcs: DataFrame) -> DataFrame:
    """``arc, leaves_before, saved_before``: the sums of ``leaves`` and ``saved`` over all arcs before each on its chain.

    ``arcs`` has ``arc, following, leaves, saved``; the last arc of the chain
    is followed by -1.  Arcs are first dealt out by ranges of their numbers,
    which keep neighbours together, and from then on so that an arc goes with
    the next one or stays, by the toss of a coin: a quarter of the runs ends
    in each level at least, on average, however the chain winds.
    """
    levels = []
    while True:
        tasks = -(-arcs.count() // TASK_ARCS)
        if tasks > 1 and not levels:
            dealt = arcs.repartitionByRange(tasks, "arc")
        elif tasks > 1:
            moves = (F.xxhash64("arc", F.lit(len(levels))) % 2 == 0) & (F.col("following") >= 0)
            dealt = arcs.repartition(tasks, F.when(moves, F.col("following")).otherwise(F.col("arc")))
        else:
            dealt = arcs.repartition(1)
        levels.append(stored(dealt.mapInArrow(_run_batches, RUN_COLUMNS), "tour-runs"))
        if tasks <= 1:
            break
        arcs = levels[-1].where("last").select(F.col("first").alias("arc"), "following", "leaves", "saved")
    sums = ["leaves_before", "saved_before"]
    ranked = levels.pop().select("arc", *sums)
    while levels:
        runs = ranked.select(F.col("arc").alias("first"), *(F.col(c).alias(f"run_{c}") for c in sums))
        joined = levels.pop().join(small_enough(runs, 1_000_000), "first")
        ranked = joined.select("arc", *((F.col(c) + F.col(f"run_{c}")).alias(c) for c in sums))
    return ranked


def _tour(nodes: DataFrame, children: DataFrame, siblings: DataFrame) -> DataFrame:
    """The arcs of the Euler tour.  Node v is entered by arc 2 v and left by arc 2 v + 1."""
    enter = nodes.select(
        (F.col("node") * 2).alias("arc"),
        F.coalesce(F.col("first_child") * 2, F.col("node") * 2 + 1).alias("following"),
        F.col("first_child").isNull().cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("n_chars")).alias("saved"),
    )
    row = Window.partitionBy("parent", "row").orderBy("node")
    within = children.select("node", F.lead("node").over(row).alias("next")).where("next IS NOT NULL")
    leave = within.select((F.col("node") * 2 + 1).alias("arc"), (F.col("next") * 2).alias("following"))
    between = siblings.select((F.col("last") * 2 + 1).alias("arc"), F.coalesce(F.col("next_first") * 2, F.col("parent") * 2 + 1).alias("following"))
    root = nodes.where("depth = 0").select((F.col("node") * 2 + 1).alias("arc"), F.lit(-1).cast("bigint").alias("following"))
    leave = leave.unionByName(between).unionByName(root)
    return enter.unionByName(leave.withColumns({"leaves": F.lit(0).cast("bigint"), "saved": F.lit(0).cast("bigint")}))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id, position, digest, n_chars``, as `numbered_turns`
    gives them: positions count from 1 without gaps in each conversation.
    ``conversations`` lists distinct ``conv_id``, those without turns too;
    without it, the conversations are those of ``turns``.

    Returns ``conv_id`` (the least that begins so), ``depth`` (number of
    turns), ``parent_conv_id``, ``n_convs`` (conversations that begin so),
    ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_chars`` (over the subtree, characters of each node's last turn that
    all but one of its conversations need not repeat) and ``ends_sha256`` (of
    the ids of conversations that end there, ascending and comma-joined).
    Rows without ``conv_id`` belong to no conversation.  No conversation gives no row.
    """
    turns = stored(_prefixes(turns.where("conv_id IS NOT NULL")), "prefixes")
    everyone = turns.select("conv_id").distinct() if conversations is None else conversations.where("conv_id IS NOT NULL").select("conv_id")
    # Least member, size, last turn and parent's key are the same whichever rows are read first.
    found = turns.groupBy(*KEY).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.min("n_chars").alias("n_chars"), F.min("up_a").alias("up_a"), F.min("up_b").alias("up_b")
    )
    nothing = {"depth": F.lit(0), **{c: F.lit(0).cast("bigint") for c in ("key_a", "key_b", "up_a", "up_b")}, "n_chars": F.lit(0)}
    root = everyone.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").withColumns(nothing)
    # Numbers follow the order of conversations, so that the tour mostly stays within a range of them.
    nodes = found.unionByName(root).repartitionByRange("conv_id", "depth").sortWithinPartitions("conv_id", "depth")
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "trie-nodes")

    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.join(parents, ["depth", "up_a", "up_b"]).select("node", "parent", "parent_conv_id")
    children = stored(children.withColumn("row", F.pmod(F.xxhash64("node"), F.lit(SIBLING_ROWS))), "trie-children")
    rows = children.groupBy("parent", "row").agg(F.min("node").alias("first"), F.max("node").alias("last"), F.count(F.lit(1)).alias("n"))
    siblings = rows.withColumn("next_first", F.lead("first").over(Window.partitionBy("parent").orderBy("row")))
    families = rows.groupBy("parent").agg(F.min_by("first", "row").alias("first_child"), F.sum("n").alias("n_children"))
    nodes = nodes.join(families.withColumnRenamed("parent", "node"), "node", "left")
    nodes = stored(nodes.join(children.select("node", "parent_conv_id"), "node", "left"), "trie-families")

    ranked = rank_tour(stored(_tour(nodes, children, siblings), "tour"))

    def inside(c: str) -> Column:
        return F.sum(F.when(F.col("arc") % 2 == 1, F.col(c)).otherwise(-F.col(c)))

    subtrees = ranked.groupBy(F.expr("arc div 2").alias("node")).agg(inside("leaves_before").alias("n_leaves"), inside("saved_before").alias("saved_chars"))

    turnless = everyone.join(turns.select("conv_id").where("depth = 1") if conversations is not None else everyone, "conv_id", "left_anti")
    ends = turns.where("ends").select(*KEY, "conv_id").unionByName(turnless.withColumns({k: nothing[k] for k in KEY}))
    ends = ends.repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    ends = ends.mapInArrow(_joined_ids, "depth int, key_a bigint, key_b bigint, ends_sha256 string")
    return (
        nodes.join(subtrees, "node")
        .join(ends, KEY, "left")
        .select(
            "conv_id",
            F.col("depth").cast("bigint").alias("depth"),
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"),
            "n_leaves",
            "saved_chars",
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
