"""Nearest neighbours of all rows in a space of a few numeric features.

The space is cut into cells by a split tree, fitted on a bounded sample, and
every cell is searched by one task.  A row's nearest within its own cell bound
how far better ones can be, so it is then sent only to those other cells that
this distance reaches: a few, whatever the number of rows.  Only what these
find comes back; the own cell is searched again to complete the result, which
costs less than keeping all near rows in between.  The result is exact.

Rows with equal features are one point that carries its first ids, as many as
anybody can need, so a crowd of equal rows costs no more than one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import small_enough, stored

# Points of one cell, on average, while there are fewer than MAX_CELLS.
CELL_POINTS = 2_000
MAX_CELLS = 32_768
# Points that the split tree is fitted on, for each cell and in all.
SAMPLE_PER_CELL = 32
# Distances worked out at once.
BLOCK = 4_000_000


class SplitTree(NamedTuple):
    """A complete binary tree: node k splits ``dims[k]`` at ``values[k]``; its children are 2 k + 1 (below) and 2 k + 2."""

    dims: np.ndarray
    values: np.ndarray


def fit_tree(points: np.ndarray, levels: int) -> SplitTree:
    """Splits of the widest dimension at its median, ``levels`` times."""
    dims, values = np.zeros(2**levels - 1, dtype=np.int64), np.zeros(2**levels - 1)
    parts = {0: points}
    for node in range(len(dims)):
        part = parts.pop(node)
        if len(part):
            dims[node] = np.ptp(part, axis=0).argmax()
            values[node] = np.median(part[:, dims[node]])
        below = part[:, dims[node]] < values[node]
        parts[2 * node + 1], parts[2 * node + 2] = part[below], part[~below]
    return SplitTree(dims, values)


def cells_within(tree: SplitTree, points: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row of ``points``, cell) for every cell that may hold something closer than ``reach``; with reach 0 the own cell only."""
    rows, nodes = np.arange(len(points)), np.zeros(len(points), dtype=np.int64)
    for _ in range((len(tree.dims) + 1).bit_length() - 1):
        offset = points[rows, tree.dims[nodes]] - tree.values[nodes]
        own = 2 * nodes + 1 + (offset >= 0)
        both = np.flatnonzero(np.abs(offset) < reach[rows])
        other = 4 * nodes[both] + 3 - own[both]
        rows, nodes = np.r_[rows, rows[both]], np.r_[own, other]
    return rows, nodes - len(tree.dims)


def nearest_points(points: np.ndarray, searched: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, places, distances) of the ``k`` nearest ``points`` to each row of ``searched``, block by block, nearest first."""
    k = min(k, len(points))
    step = max(1, BLOCK // len(points))
    for at in range(0, len(searched), step):
        block = searched[at : at + step]
        squares = np.zeros((len(block), len(points)))
        for d in range(points.shape[1]):
            squares += (block[:, d, None] - points[:, d]) ** 2
        places = np.argpartition(squares, k - 1, axis=1)[:, :k]
        found = np.take_along_axis(squares, places, axis=1)
        order = np.argsort(found, axis=1, kind="stable")
        yield at, np.take_along_axis(places, order, axis=1), np.sqrt(np.take_along_axis(found, order, axis=1))


def nearest_neighbours(df: DataFrame, features: Sequence[str], k: int = 10) -> DataFrame:
    """``id, position, similar_id, distance``: the ``k`` rows of ``df`` nearest to each, or all others if there are fewer.

    Features are scaled to mean 0 and population standard deviation 1 over
    ``df``; one that never varies counts as 0.  Rows where a feature is NULL or
    not finite have no neighbours and are none.  ``id`` must be unique and not
    NULL.  Ties come in any order.
    """
    features = list(features)
    finite = F.lit(True)
    for f in features:
        finite &= F.coalesce(F.abs(f) < float("inf"), F.lit(False))
    rows = stored(df.select("id", *(F.col(f).cast("double").alias(f) for f in features)).where(finite), "feature-rows")
    moments = rows.agg(*(F.avg(f) for f in features), *(F.stddev_pop(f) for f in features)).first()
    if moments[0] is None:
        return rows.select("id", F.lit(1).alias("position"), F.col("id").alias("similar_id"), F.lit(0.0).alias("distance"))
    mean, spread = np.array(moments[: len(features)]), np.array(moments[len(features) :])
    factor = np.divide(1.0, spread, out=np.zeros_like(spread), where=spread > 0)

    def scaled(table: pd.DataFrame | pa.RecordBatch) -> np.ndarray:
        return np.column_stack([(np.asarray(table[f], dtype=float) - m) * s for f, m, s in zip(features, mean, factor)])

    first_ids = Window.partitionBy(*features).orderBy("id")
    points = rows.withColumn("n", F.row_number().over(first_ids)).where(F.col("n") <= k + 1)
    points = points.groupBy(*features).agg(F.array_sort(F.collect_list("id")).alias("ids"))
    points = stored(points.select(F.monotonically_increasing_id().alias("point"), *features, "ids"), "feature-points")
    total = points.count()
    levels = max(0, min(total // CELL_POINTS, MAX_CELLS) - 1).bit_length()
    wanted = SAMPLE_PER_CELL * 2**levels
    sample = points.select(*features).sample(min(1.0, 1.2 * wanted / total), seed=11).limit(2 * wanted)
    tree = fit_tree(scaled(sample.toPandas()), levels)

    columns = ", ".join(f"`{f}` double" for f in features)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = scaled(batch)
            _, cells = cells_within(tree, table, np.zeros(len(table)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    placed = points.mapInArrow(place, f"point bigint, {columns}, ids array<string>, cell bigint")
    sized = points.withColumn("ids", F.size("ids")).mapInArrow(place, f"point bigint, {columns}, ids int, cell bigint")

    def measure(cell: pd.DataFrame) -> pd.DataFrame:
        """For each point of a cell, the distance that ``k`` other ids of the cell are within."""
        table, counts, reach = scaled(cell), cell["ids"].to_numpy(), np.full(len(cell), np.inf)
        for at, places, distances in nearest_points(table, table, k + 1):
            enough = np.cumsum(counts[places], axis=1) > k
            bound = distances[np.arange(len(places)), enough.argmax(axis=1)]
            reach[at : at + len(places)] = np.where(enough[:, -1], bound, np.inf)
        return cell[["point", *features]].assign(home=cell["cell"], reach=reach)

    measured = stored(sized.groupBy("cell").applyInPandas(measure, f"point bigint, {columns}, home bigint, reach double"), "feature-reach")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, cells = cells_within(tree, scaled(batch), batch["reach"].to_numpy())
            away = cells != batch["home"].to_numpy()[at]
            sent = batch.take(pa.array(at[away]))
            yield pa.RecordBatch.from_arrays([*sent.columns, pa.array(cells[away])], [*sent.schema.names, "cell"])

    abroad = measured.mapInArrow(send, f"point bigint, {columns}, home bigint, reach double, cell bigint")

    def answer(cell: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        """What a cell holds within the reach of points of other cells."""
        found = []
        if len(cell) and len(asked):
            ids, points, homes, reach = cell["ids"].to_numpy(), *(asked[c].to_numpy() for c in ("point", "home", "reach"))
            for at, places, distances in nearest_points(scaled(cell), scaled(asked), k + 1):
                within = (distances < reach[at : at + len(places), None]).sum(axis=1)
                for row in np.flatnonzero(within):
                    near = [(d, i) for d, p in zip(distances[row, : within[row]], places[row]) for i in ids[p]][: k + 1]
                    found.append((points[at + row], homes[at + row], *map(list, zip(*near))))
        return pd.DataFrame(found, columns=["point", "home", "distances", "others"])

    answers = placed.groupBy("cell").cogroup(abroad.groupBy("cell")).applyInPandas(
        answer, "point bigint, home bigint, distances array<double>, others array<string>"
    )

    def complete(cell: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        """The nearest ids of every id that the points of a cell carry."""
        foreign = {}
        for point, distances, others in zip(answers["point"], answers["distances"], answers["others"]):
            foreign.setdefault(point, []).extend(zip(distances, others))
        table, ids, points, found = scaled(cell), cell["ids"].to_numpy(), cell["point"].to_numpy(), []
        for at, places, distances in nearest_points(table, table, k + 1):
            for row, (near, far) in enumerate(zip(places, distances), at):
                pairs = sorted([(d, i) for d, p in zip(far, near) for i in ids[p]] + foreign.get(points[row], []))
                for own in ids[row]:
                    chosen = [pair for pair in pairs if pair[1] != own][:k]
                    found.append((own, [d for d, _ in chosen], [i for _, i in chosen]))
        return pd.DataFrame(found, columns=["id", "distances", "others"])

    near = placed.groupBy("cell").cogroup(answers.groupBy("home")).applyInPandas(complete, "id string, distances array<double>, others array<string>")
    # Rows that their point does not carry have more than k equal ones, the first of which are their nearest.
    crowds = small_enough(points.where(F.size("ids") > k).select(*features, "ids"), 100_000)
    crowded = rows.join(crowds, features).where(~F.array_contains("ids", F.col("id")))
    crowded = crowded.select("id", F.array_repeat(F.lit(0.0), k).alias("distances"), F.slice("ids", 1, k).alias("others"))
    pairs = near.unionByName(crowded).select("id", F.posexplode(F.arrays_zip("distances", "others")).alias("position", "p"))
    return pairs.select("id", (F.col("position") + 1).alias("position"), F.col("p.others").alias("similar_id"), F.col("p.distances").alias("distance"))
