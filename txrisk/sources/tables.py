"""Reading stored tables with declared schemas."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from txrisk import schemas


class SchemaMismatch(ValueError):
    """A stored file's column types differ from the declared ones."""


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_types(df: DataFrame, declared: T.StructType) -> None:
    """Raise when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in df.schema.fields}
    for field in declared.fields:
        if field.name not in stored:
            raise SchemaMismatch(f"column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"column {field.name} is stored as {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def parquet_scan(
    spark: SparkSession,
    path: str,
    declared: T.StructType | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet file or date-partitioned folder, keeping only ``columns``.

    With a declared schema the stored types are checked against it first, so
    a file written with other types fails instead of being cast silently.
    The projection reaches the scan, so only the named columns are read.
    """
    df = spark.read.parquet(path)
    if declared is not None:
        check_types(df, declared)
        df = df.select(*[f.name for f in declared.fields])
    if columns is not None:
        df = df.select(*columns)
    return df


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read one of the project's tables with its declared schema."""
    return parquet_scan(spark, table_path(data_dir, name), schemas.TABLES[name], columns)
