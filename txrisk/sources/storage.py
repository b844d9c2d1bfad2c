"""Writing and reading the date-partitioned tables the jobs keep."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def snapshot_write(df: DataFrame, path: str) -> None:
    """Replace the whole table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def by_partition(df: DataFrame, by: str = "date") -> DataFrame:
    """Gather the rows of each value of ``by``, as a write partitioned by it needs them.

    The rebalance hint clusters rows by the partition column, so each task
    writes into few dates instead of every task leaving a small file in every
    date. AQE then splits a date that is too big for one task and merges
    small ones, without the extra sampling pass a range partitioning needs.
    """
    return df.hint("rebalance", by)


def partition_overwrite(df: DataFrame, path: str, by: str = "date", gathered: bool = False) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds.

    ``gathered`` rows come from ``by_partition`` and are written as they lie.
    """
    (
        (df if gathered else by_partition(df, by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(by)
        .parquet(path)
    )


def partition_append(df: DataFrame, path: str, by: str = "date") -> None:
    """Add ``df`` to a partitioned table, leaving every stored row as it is."""
    by_partition(df, by).write.mode("append").partitionBy(by).parquet(path)


def read_partitioned(spark: SparkSession, path: str, declared: T.StructType) -> DataFrame:
    """Read a date-partitioned table with a declared schema (date as a date)."""
    return spark.read.schema(declared).parquet(path).select(
        *[f.name for f in declared.fields])


def _folder(spark: SparkSession, path: str):
    """A folder and its file system, which may be any that Spark can read."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the write of a table ended: Spark leaves a mark then."""
    mark, files = _folder(spark, f"{path}/_SUCCESS")
    return files.exists(mark)


def partition_values(spark: SparkSession, path: str, by: str = "date") -> list[str]:
    """The values of ``by`` that have a folder in a partitioned table, lowest text first.

    Only the names of the folders are read. A missing table has none.
    """
    folder, files = _folder(spark, path)
    if not files.exists(folder):
        return []
    names = [entry.getPath().getName() for entry in files.listStatus(folder)]
    return sorted(name.removeprefix(f"{by}=") for name in names if name.startswith(f"{by}="))


def high_water_mark(
    spark: SparkSession, path: str, declared: T.StructType, default: dt.date | None = None,
    column: str = "date",
) -> dt.date | None:
    """Latest stored date, or ``default`` when the table is missing or empty.

    In a table partitioned by date the folders' names tell the dates. They are
    opened from the newest on, only to see whether they hold a row, so an older
    date is never read. In any other table the dates themselves are read. Only a
    missing folder means "no mark"; any other read failure is raised rather than
    treated as a reason to recompute everything.
    """
    stored = [v for v in partition_values(spark, path, column) if v[:1].isdigit()]
    if stored:
        rest = T.StructType([f for f in declared.fields if f.name != column])
        for value in reversed(stored):
            if not spark.read.schema(rest).parquet(f"{path}/{column}={value}").isEmpty():
                return dt.date.fromisoformat(value)
        return default
    try:
        df = read_partitioned(spark, path, declared)
        row = df.agg(F.max(column).alias("mark")).first()
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return default
        raise
    return row["mark"] if row["mark"] is not None else default


def incremental_scan(df: DataFrame, after: dt.date | None, column: str = "date") -> DataFrame:
    """Rows dated strictly after ``after``; every row when there is no mark.

    The mark is a literal, so on a partitioned table the filter prunes whole
    date folders and on a plain file it becomes a pushed Parquet filter.
    """
    if after is None:
        return df
    return df.where(F.col(column) > F.lit(after))


def partition_counts(df: DataFrame) -> DataFrame:
    """Rows, distinct transactions and frauds per stored date."""
    return df.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("TRANSACTION_ID").alias("distinct_transactions"),
        F.count_if(F.col("TX_FRAUD") == 1).alias("frauds"),
    )


def fraud_summary(df: DataFrame) -> DataFrame:
    """Per date: transactions, frauds in total and per scenario, and the defrauded amount."""
    fraud = F.col("TX_FRAUD") == 1
    scenario = F.col("TX_FRAUD_SCENARIO")
    return df.groupBy("date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("frauds"),
        F.count_if(scenario == 1).alias("amount_frauds"),
        F.count_if(scenario == 2).alias("terminal_frauds"),
        F.count_if(scenario == 3).alias("card_frauds"),
        F.coalesce(F.sum(F.when(fraud, F.col("TX_AMOUNT"))), F.lit(0.0)).alias("fraud_amount"),
        F.avg(F.when(fraud, 1.0).otherwise(0.0)).alias("fraud_rate"),
    )


def terminal_fraud_ranking(df: DataFrame, min_transactions: int = 50, k: int = 20) -> DataFrame:
    """The ``k`` terminals with the highest fraud rate among those with at least
    ``min_transactions`` rows; ties by more frauds, then the lower ID.

    Per-terminal counts are partially aggregated in each task, so the hot
    gateway terminal never sits in one task, and the top-k is taken per
    partition before the final merge.
    """
    per_terminal = df.groupBy("TERMINAL_ID").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("TX_FRAUD") == 1).alias("frauds"),
    ).where(F.col("transactions") >= F.lit(min_transactions))
    ranked = per_terminal.withColumn("fraud_rate", F.col("frauds") / F.col("transactions"))
    order = [F.col("fraud_rate").desc(), F.col("frauds").desc(), F.col("TERMINAL_ID")]
    top = ranked.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "TERMINAL_ID", "transactions", "frauds", "fraud_rate")


def preview(df: DataFrame, order: list[str], n: int = 10) -> DataFrame:
    """First ``n`` rows in ``order`` with their rank from 1.

    ``orderBy().limit()`` is planned as a per-partition top-n and a merge,
    so no global sort of the table happens.
    """
    top = df.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        *df.columns,
    )
