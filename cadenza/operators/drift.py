"""How far the values of each delivery depart from those of all earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.sources.tables import stored

# Distinct values of a measure that one task compares for all dates.
RANGE_VALUES = 5_000


def _largest_gaps(values: pd.DataFrame, below: pd.DataFrame) -> pd.DataFrame:
    """Per date, the largest difference of shares at the values of one range.

    ``values`` counts rows per value and date; ``below`` has, for every date of
    the measure, its rows below this range and in all.
    """
    below = below.sort_values("delivery_date")
    dates = pd.Index(below["delivery_date"])
    places, distinct = pd.factorize(values["value"], sort=True)
    counts = np.zeros((len(distinct), len(dates)))
    np.add.at(counts, (places, dates.get_indexer(values["delivery_date"])), values["n"].to_numpy(dtype=float))
    upto = counts.cumsum(axis=0) + below["below"].to_numpy(dtype=float)
    total = below["total"].to_numpy(dtype=float)
    earlier, earlier_total = upto.cumsum(axis=1) - upto, total.cumsum() - total
    with np.errstate(invalid="ignore", divide="ignore"):
        gaps = np.abs(upto / total - earlier / earlier_total).max(axis=0)
    out = pd.DataFrame({"measure": below["of"].to_numpy(), "delivery_date": dates, "gap": gaps})
    return out[np.isfinite(gaps)]


def measure_drift(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """``delivery_date, measure, nb_values, nb_missing, nb_before, shift`` for every date and measure.

    ``shift`` is the two-sample Kolmogorov-Smirnov distance between the date's
    values and all earlier ones, NULL where either side has none.  Rows are
    counted by value first.  The values of a measure are then cut into ranges;
    counts below a range come from a table of ranges and dates, so each range
    is compared on its own, for all dates at once.
    """
    named = [F.struct(F.lit(m).alias("measure"), F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double")).alias("value")) for m in measures]
    each = rows.select("delivery_date", F.inline(F.array(*named)))
    counts = stored(each.groupBy("measure", "delivery_date", "value").agg(F.count(F.lit(1)).alias("n")), "value-counts")
    dates = counts.groupBy("measure", "delivery_date").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("nb_values"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nb_missing"),
    )
    earlier = Window.partitionBy("measure").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    dates = stored(dates.withColumn("nb_before", F.coalesce(F.sum("nb_values").over(earlier), F.lit(0))), "measured-dates")

    present = counts.where("value IS NOT NULL")
    most = present.groupBy("measure").agg(F.approx_count_distinct("value").alias("n")).agg(F.max("n")).first()[0] or 0
    cuts = [k / (most // RANGE_VALUES + 1) for k in range(1, most // RANGE_VALUES + 1)]
    if cuts:
        bounds = present.select("measure", "value").distinct().groupBy("measure").agg(F.percentile_approx("value", cuts, 100 * len(cuts)).alias("bounds"))
        present = present.join(F.broadcast(bounds), "measure").withColumn("range", F.size(F.filter("bounds", lambda b: b < F.col("value")))).drop("bounds")
    else:
        present = present.withColumn("range", F.lit(0))
    present = stored(present, "value-ranges")

    ranges = present.select("measure", "range").distinct().join(dates.select("measure", "delivery_date", F.col("nb_values").alias("total")), "measure")
    within = present.groupBy("measure", "range", "delivery_date").agg(F.sum("n").alias("n"))
    lower = Window.partitionBy("measure", "delivery_date").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = ranges.join(within, ["measure", "range", "delivery_date"], "left")
    below = below.withColumn("below", F.coalesce(F.sum("n").over(lower), F.lit(0)))
    below = below.select(F.col("measure").alias("of"), F.col("range").alias("in_range"), "delivery_date", "total", "below")
    gaps = present.groupBy("measure", "range").cogroup(below.groupBy("of", "in_range"))
    gaps = gaps.applyInPandas(_largest_gaps, "measure string, delivery_date date, gap double")
    shifts = gaps.groupBy("measure", "delivery_date").agg(F.max("gap").alias("shift"))
    return dates.join(shifts, ["measure", "delivery_date"], "left").select(
        "delivery_date", "measure", "nb_values", "nb_missing", "nb_before", "shift"
    )
