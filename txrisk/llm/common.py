"""Shared steps of the corpus operators: reading tables, per-text work, numbering."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txrisk.session import fresh_path

# Rows handed back to Spark at once by per-text work; results may be much
# larger than the texts they come from.
ROWS_PER_BATCH = 256


# Rows that Spark hands to Python at once. Its default suits rows of numbers; as
# many texts take hundreds of megabytes per task.
TEXTS_PER_BATCH = 1000


def limit_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches from now on in this session."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared work folder and read it back.

    This cuts the lineage: later passes read the written table, and a lost
    executor costs no recomputation of what led to it.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_bytes(column: str = "text") -> Column:
    """The UTF-8 bytes of a text column; a null text counts as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def fold_case(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.lower().split()


def emit(columns: list[list], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema)], schema=schema)


def per_text(docs: DataFrame, keep: list[str], make: Callable[[], Callable[[bytes], tuple]],
             fields: str) -> DataFrame:
    """The ``keep`` columns of every row and what a function returns for its text.

    ``make`` is called once per task and returns the function, which maps the
    UTF-8 bytes of one whole text to a tuple with the values of ``fields``.
    """
    kept = docs.select(*keep)
    schema = StructType(kept.schema.fields + StructType.fromDDL(fields).fields)
    arrow = to_arrow_schema(schema)
    width = len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                results = [function(text) for text in part.column(width).to_pylist()]
                made = [pa.array(list(values), field.type) for values, field in zip(zip(*results), list(arrow)[width:])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(i).cast(arrow.field(i).type) for i in range(width)] + made, schema=arrow)

    return docs.select(*keep, text_bytes().alias("_text_bytes")).mapInArrow(run, schema)


def positions(rows: DataFrame, group: str, key: str, out: str, slices: int = 1024) -> DataFrame:
    """Gapless positions from 0 within each ``group``, without a task per group.

    Rows are dealt into ``slices`` by a hash of ``key``; each (group, slice) is
    numbered on its own and shifted by the sizes of the slices before it. Only
    the slice sizes, at most ``slices`` per group, are broadcast.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    before = Window.partitionBy(group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sliced.groupBy(group, "_slice").agg(F.count(F.lit(1)).alias("_n")).select(
        group, "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift"))
    numbered = sliced.withColumn(
        out, F.row_number().over(Window.partitionBy(group, "_slice").orderBy(key)) - 1)
    return numbered.join(F.broadcast(shifts), [group, "_slice"]).withColumn(
        out, F.col(out) + F.col("_shift")).drop("_slice", "_shift")
