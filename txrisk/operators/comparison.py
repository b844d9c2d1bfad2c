"""Features compared: with the fraud label, with each other, and between two tables."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.running import running_totals
from txrisk.operators.curves import areas, score_cuts

RANKING = ("feature string, non_null bigint, areaUnderROC double, rank int, correlated_feature string, "
           "correlation double")


def value_rows(rows: DataFrame, names: list[str], *keep: str) -> DataFrame:
    """One row (feature, value) per non-null value, rounded to 6 decimals, with the ``keep`` columns."""
    cells = F.array(*(F.struct(F.lit(n).alias("feature"), F.round(F.col(n).cast("double"), 6).alias("value"))
                      for n in names))
    return rows.select(*keep, F.explode(cells).alias("cell")).select(*keep, "cell.*").where("value IS NOT NULL")


def correlations(rows: DataFrame, names: list[str]) -> dict[tuple[str, str], float]:
    """Pearson correlation of each pair over the rows where both have a value, from one set of sums.

    Each task adds up products of all columns at once. Values are taken from the
    lowest one on, so that a constant feature has a variance of exactly 0. Pairs
    without a correlation (a constant feature, no common rows) are left out.
    """
    size = len(names)
    lowest = [value or 0.0 for value in rows.agg(*(F.min(n) for n in names)).first()]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((4, size, size))
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]) - lowest
            known = ~np.isnan(values)
            values, known = np.where(known, values, 0.0), known.astype(float)
            sums += known.T @ known, values.T @ known, (values * values).T @ known, values.T @ values
        yield pa.RecordBatch.from_pydict({"slot": np.arange(sums.size), "total": sums.ravel()})

    found = rows.select(*(F.col(n).cast("double") for n in names)).mapInArrow(add_up, "slot long, total double").groupBy(
        "slot").agg(F.sum("total")).collect()
    sums = np.zeros(4 * size * size)
    for slot, total in found:
        sums[slot] = total
    count, total, squares, products = sums.reshape(4, size, size)
    # Row i, column j: figures of feature i over the rows where j has a value too.
    with np.errstate(divide="ignore", invalid="ignore"):
        spread = squares - total * total / count
        related = (products - total * total.T / count) / np.sqrt(spread * spread.T)
    return {(names[i], names[j]): float(related[i, j]) for i, j in combinations(range(size), 2)
            if np.isfinite(related[i, j])}


def ranked_features(rows: DataFrame, names: list[str], label: str = "TX_FRAUD") -> DataFrame:
    """One row per feature: its area under the ROC curve, its rank by that and its closest relative.

    All features go through one sort of their distinct values. A feature that
    has no values of one class has no area and ranks last.
    """
    cuts = score_cuts(value_rows(rows, names, label), ["feature"], "value", label)
    found = {row["feature"]: row for row in areas(cuts, ["feature"]).join(
        cuts.groupBy("feature").agg(F.sum(F.col("frauds") + F.col("others")).alias("n")), "feature").collect()}
    area = {name: found[name]["areaUnderROC"] if name in found else None for name in names}
    order = sorted(names, key=lambda n: (area[n] is None, -abs((area[n] or 0.5) - 0.5), n))
    related = correlations(rows, names)
    out = []
    for name in names:
        others = [(-abs(value), a if b == name else b, value) for (a, b), value in related.items() if name in (a, b)]
        _, other, correlation = min(others, default=(None, None, None))
        out.append((name, found[name]["n"] if name in found else 0, area[name], order.index(name) + 1, other, correlation))
    return rows.sparkSession.createDataFrame(out, RANKING)


def distribution_distances(stored: DataFrame, live: DataFrame, names: list[str]) -> DataFrame:
    """Per feature, sizes, means and the largest difference of the two cumulative shares.

    Both are rows of (feature, value). They are counted per distinct value first,
    so repeated requests and hot terminals cost nothing. Features are counted
    under their place in ``names``, which takes less memory than the name. The
    distance is null where one side has no values.
    """
    place = F.array_position(F.array(*map(F.lit, names)), F.col("feature")).cast("int")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    counts = stored.select(place.alias("place"), "value", one.alias("stored"), zero.alias("live")).unionByName(
        live.select(place.alias("place"), "value", zero.alias("stored"), one.alias("live"))).groupBy(
        "place", (F.col("value") + F.lit(0.0)).alias("value")).agg(*(F.sum(c).alias(c) for c in ("stored", "live")))
    totals = running_totals(counts, ["place"], "value", ["stored", "live"])
    apart = F.abs(F.try_divide("stored_to", "stored_all") - F.try_divide("live_to", "live_all"))
    found = totals.groupBy("place").agg(
        F.sum("stored").alias("stored_values"), F.sum("live").alias("live_values"),
        F.try_divide(F.sum(F.col("value") * F.col("stored")), F.sum("stored")).alias("stored_mean"),
        F.try_divide(F.sum(F.col("value") * F.col("live")), F.sum("live")).alias("live_mean"),
        F.max(apart).alias("distance"))
    every = stored.sparkSession.createDataFrame(list(enumerate(names, 1)), "place int, feature string")
    return F.broadcast(every).join(found, "place", "left").drop("place").fillna(0, ["stored_values", "live_values"])
