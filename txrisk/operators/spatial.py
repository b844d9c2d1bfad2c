"""Pairs of customers and terminals closer than a radius on the plane.

Spark would plan a distance condition as a nested-loop join over all pairs.
Here both sides get a grid cell of side ``r``; each terminal is copied into
the 3 x 3 block of cells around its own, and the join is an equi-join on the
cell followed by the exact distance test. Any pair closer than ``r`` lies in
neighbouring cells, so no pair is missed, and each customer meets only the
terminals of nine cells.

On a plane of fixed size the number of pairs grows with customers times
terminals. Jobs that only need each customer's terminals therefore take them
gathered: they are found in the task that holds the cell, and the pairs are
neither shuffled nor stored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

RADIUS = 3.0
# Terminals that a task hands back at once, in the lists of some customers.
IDS_PER_BATCH = 500_000


def radius_join(customers: DataFrame, terminals: DataFrame, r: float = RADIUS,
                gathered: bool = False) -> DataFrame:
    """(CUSTOMER_ID, TERMINAL_ID, distance) for every pair with distance < r.

    Profiles with a null coordinate pair with nothing. With ``gathered``, every
    row of ``customers`` is returned with the ascending IDs of its terminals.
    """
    c = customers.where(F.col("x_customer_id").isNotNull() & F.col("y_customer_id").isNotNull())
    t = terminals.where(F.col("x_terminal_id").isNotNull() & F.col("y_terminal_id").isNotNull())
    c = c.select("CUSTOMER_ID", "x_customer_id", "y_customer_id",
                 F.floor(F.col("x_customer_id") / r).alias("cx"),
                 F.floor(F.col("y_customer_id") / r).alias("cy"))
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
    t = t.select("TERMINAL_ID", "x_terminal_id", "y_terminal_id",
                 F.floor(F.col("x_terminal_id") / r).alias("tx"),
                 F.floor(F.col("y_terminal_id") / r).alias("ty"),
                 F.explode(offsets).alias("o"))
    t = t.select("TERMINAL_ID", "x_terminal_id", "y_terminal_id",
                 (F.col("tx") + F.col("o.dx")).alias("cx"),
                 (F.col("ty") + F.col("o.dy")).alias("cy"))
    if gathered:
        return _near_lists(customers, t, r)
    pairs = c.join(t, ["cx", "cy"], "inner")
    distance = F.sqrt(
        (F.col("x_customer_id") - F.col("x_terminal_id")) ** 2
        + (F.col("y_customer_id") - F.col("y_terminal_id")) ** 2)
    return (pairs.select("CUSTOMER_ID", "TERMINAL_ID", distance.alias("distance"))
            .where(F.col("distance") < F.lit(r)))


def _near_lists(customers: DataFrame, terminals: DataFrame, r: float) -> DataFrame:
    """The rows of ``customers`` with ``available_terminals``; ``terminals`` are copied into their cells.

    Each task reads a cell's terminals and then its customers, one after the other.
    """
    profile = F.struct(*customers.columns)
    x, y = F.col("x_customer_id"), F.col("y_customer_id")
    homes = customers.select(  # without a coordinate, this is no terminal's cell
        F.concat_ws(":", F.floor(x / r), F.floor(y / r)).alias("cell"), F.lit(None).cast("bigint").alias("id"),
        x.cast("double").alias("x"), y.cast("double").alias("y"), profile.alias("profile"))
    places = terminals.where(F.col("TERMINAL_ID").isNotNull()).select(
        F.concat_ws(":", "cx", "cy"), F.col("TERMINAL_ID").cast("bigint"), F.col("x_terminal_id").cast("double"),
        F.col("y_terminal_id").cast("double"), F.lit(None).cast(homes.schema["profile"].dataType))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in customers.schema.fields]
                          + [T.StructField("available_terminals", T.ArrayType(T.LongType()))])
    arrow = to_arrow_schema(schema)

    def listed(rows: pa.RecordBatch, lists: list[np.ndarray]) -> pa.RecordBatch:
        ends = np.cumsum([0] + [len(ids) for ids in lists])
        columns = [*rows.column(4).flatten(), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), np.concatenate(lists))]
        return pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow)], schema=arrow)

    def with_lists(rows: pa.RecordBatch, ids: np.ndarray, tx: np.ndarray, ty: np.ndarray) -> Iterator[pa.RecordBatch]:
        lists, size, start = [], 0, 0
        for cx, cy in zip(*(rows.column(i).to_numpy(zero_copy_only=False) for i in (2, 3))):
            dx, dy = tx - cx, ty - cy
            lists.append(ids[np.sqrt(dx * dx + dy * dy) < r])
            size += len(lists[-1])
            if size >= IDS_PER_BATCH:
                yield listed(rows.slice(start, len(lists)), lists)
                lists, size, start = [], 0, start + len(lists)
        if lists:
            yield listed(rows.slice(start), lists)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, known = None, []
        for batch in batches:
            is_home = batch.column(4).is_valid().to_numpy(zero_copy_only=False)
            kinds = 2 * batch.column(0).dictionary_encode().indices.to_numpy() + is_home
            borders = [0, *(np.flatnonzero(np.diff(kinds)) + 1).tolist(), len(kinds)] if len(kinds) else []
            for start, end in zip(borders, borders[1:]):
                part = batch.slice(start, end - start)
                if part.column(0)[0].as_py() != cell:
                    cell, known = part.column(0)[0].as_py(), [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))]
                if is_home[start]:
                    known = [tuple(map(np.concatenate, zip(*known)))]
                    yield from with_lists(part, *known[0])
                else:
                    known.append(tuple(part.column(i).to_numpy() for i in (1, 2, 3)))

    return homes.unionAll(places).repartition("cell").sortWithinPartitions(
        "cell", F.col("profile").isNotNull(), "id").mapInArrow(run, schema)


def available_terminals(customers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every customer with its ascending list of nearby terminals and their number.

    ``pairs`` that are gathered already keep their customers' other columns, so
    that long lists need not be joined to them.
    """
    if "available_terminals" in pairs.columns:
        return pairs.withColumn("nb_terminals", F.size("available_terminals"))
    lists = pairs.groupBy("CUSTOMER_ID").agg(
        F.array_sort(F.collect_set("TERMINAL_ID")).alias("available_terminals"))
    ids = customers.select("CUSTOMER_ID").distinct()
    joined = ids.join(lists, "CUSTOMER_ID", "left")
    terminals = F.coalesce(F.col("available_terminals"), F.array().cast("array<bigint>"))
    return joined.select("CUSTOMER_ID", terminals.alias("available_terminals"),
                         F.size(terminals).cast("int").alias("nb_terminals"))
