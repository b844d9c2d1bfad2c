"""Short codes for vectors: each part is replaced by the number of its nearest codebook entry.

Vectors are scaled to integers and cut into equal parts, and every part position
has a codebook of its own. All arithmetic is on integers, so the codes do not
depend on how the table is partitioned.

Most distances are never computed. A few fixed pivots per part position are
measured against every part once. In each round only the distances between
pivots and entries are new, and the difference between the two bounds the
distance of a part to an entry from below. Entries are tried in the order of
that bound, until it exceeds the best exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.llm.common import emit, stored

SCALE = 4096
# Scaled components are held within this size, so that no sum leaves 64 bits.
LARGEST = 1 << 26
PIVOTS = 4
# More than the rounding error of any root taken here, less than any real difference matters.
SLACK = 1e-6


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of integer vectors along the last axis."""
    apart = a - b
    return (apart * apart).sum(axis=-1)


def spread_out(entries: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Entries that lie far from each other: each next one is farthest from those before it."""
    chosen = [0]
    while len(chosen) < min(count, len(entries)):
        chosen.append(int(squared(entries[:, None], entries[chosen]).min(axis=1).argmax()))
    return entries[chosen]


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, entries: np.ndarray,
                    pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """(entry, squared distance) of each part's nearest entry, ties to the lower entry.

    The last value is the number of exact distances that were computed.
    """
    between = np.sqrt(squared(entries[:, None], pivots))
    bounds = np.abs(to_pivots[:, None] - between).max(axis=2)
    order = bounds.argsort(axis=1, kind="stable")
    best = np.full(len(parts), np.iinfo(np.int64).max)
    code, rows, evaluated = np.zeros(len(parts), np.int64), np.arange(len(parts)), 0
    for rank in range(len(entries)):
        entry = order[rows, rank]
        open_ = bounds[rows, entry] <= np.sqrt(best[rows]) + SLACK
        rows, entry = rows[open_], entry[open_]
        if not len(rows):
            break
        exact = squared(parts[rows], entries[entry])
        evaluated += len(rows)
        better = (exact < best[rows]) | ((exact == best[rows]) & (entry < code[rows]))
        best[rows[better]], code[rows[better]] = exact[better], entry[better]
    return code, best, evaluated


def matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(rows, -1)


def vector_codes(vectors: DataFrame, keep: list[str], parts: int = 8, entries: int = 16,
                 rounds: int = 6) -> tuple[DataFrame, np.ndarray]:
    """The ``keep`` columns of each row with ``codes`` (one entry per part) and ``error``.

    Also returns the codebooks, an array by part, entry and position. ``error``
    is the squared distance between the scaled vector and its code. The
    codebooks start from the vectors with the lowest vec_id and are moved
    ``rounds`` times to the mean of their parts, rounded down.

    Rows take no part if their vector is null, empty, or holds a null or
    non-finite component, or if its length is not a multiple of ``parts`` or
    differs from that of the first vector. Rows without vec_id come last when
    the codebooks are started, and rows that share one are ordered by vector.
    Components beyond 2^26 after scaling count as that much. An empty table
    gives no rows and empty codebooks.
    """
    whole = F.col("embedding").cast("array<double>")
    odd = F.exists(whole, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform(whole, lambda x: F.floor(
        F.greatest(F.least(x * SCALE, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))).cast("int"))
    usable = vectors.where(F.col("embedding").isNotNull()).where(
        ~odd & (F.size("embedding") > 0) & (F.size("embedding") % parts == 0)).select(
        F.struct(*keep).alias("kept"), F.col("vec_id").alias("place"), scaled.alias("vector"))
    order = [F.asc_nulls_last("place"), F.asc("vector")]
    first = usable.orderBy(*order).first()
    if first is None:
        return usable.select("kept.*", F.array().cast("array<int>").alias("codes"),
                             F.lit(0).cast("long").alias("error")), np.zeros((parts, 0, 0), np.int64)
    usable = usable.where(F.size("vector") == len(first["vector"]))
    start = np.array([row["vector"] for row in usable.orderBy(*order).limit(entries).collect()], np.int64)
    books = start.reshape(len(start), parts, -1).swapaxes(0, 1).copy()
    pivots = np.stack([spread_out(book) for book in books])
    width = books.shape[2]

    def with_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cut = matrix(batch.column(1), batch.num_rows).astype(np.int64).reshape(-1, parts, 1, width)
                distances = np.sqrt(squared(cut, pivots)).reshape(batch.num_rows, -1)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).cast(measured_schema.field(i).type) for i in range(2)),
                     pa.array(list(distances), pa.list_(pa.float64()))], schema=measured_schema)

    fields = StructType([*usable.select("kept", "vector").schema.fields,
                         *StructType.fromDDL("to_pivots array<double>").fields])
    measured_schema = to_arrow_schema(fields)
    measured = stored(usable.select("kept", "vector").mapInArrow(with_pivots, fields), "vector-parts")

    def assigned(batch: pa.RecordBatch, books: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(parts, entries, distances) for each part position."""
        cut = matrix(batch.column("vector"), batch.num_rows).astype(np.int64).reshape(-1, parts, width)
        near = matrix(batch.column("to_pivots"), batch.num_rows).reshape(-1, parts, pivots.shape[1])
        for part in range(parts):
            code, distance, _ = nearest_entries(cut[:, part], near[:, part], books[part], pivots[part])
            yield cut[:, part], code, distance

    def moved(books: np.ndarray) -> np.ndarray:
        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((*books.shape[:2], width + 1), np.int64)
            for batch in batches:
                if batch.num_rows:
                    for part, (rows, code, _) in enumerate(assigned(batch, books)):
                        np.add.at(sums[part], code, np.pad(rows, ((0, 0), (0, 1)), constant_values=1))
            yield pa.RecordBatch.from_pydict({"slot": np.arange(sums.size), "total": sums.ravel()})

        # One row per component of the codebooks, whatever the size of the table.
        found = measured.select("vector", "to_pivots").mapInArrow(totals, "slot long, total long").groupBy(
            "slot").agg(F.sum("total").alias("total")).collect()
        sums = np.zeros((*books.shape[:2], width + 1), np.int64)
        sums.ravel()[[row["slot"] for row in found]] = [row["total"] for row in found]
        count = sums[:, :, -1:]
        return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), books)

    for _ in range(rounds):
        books = moved(books)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                codes, errors = zip(*((code, distance) for _, code, distance in assigned(batch, books)))
                kept = batch.column("kept").cast(coded_schema.field(0).type)
                yield pa.RecordBatch.from_arrays([kept, *emit(
                    [list(np.stack(codes, axis=1).astype(np.int32)), sum(errors)], digits_schema).columns],
                    schema=coded_schema)

    digits = StructType.fromDDL("codes array<int>, error long")
    digits_schema = to_arrow_schema(digits)
    fields = StructType([measured.schema["kept"], *digits.fields])
    coded_schema = to_arrow_schema(fields)
    return measured.mapInArrow(coded, fields).select("kept.*", "codes", "error"), books
