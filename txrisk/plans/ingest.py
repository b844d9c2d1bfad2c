"""Jobs that label a batch and keep the date-partitioned transaction table.

The daily ingest labels the new batch with the three fraud scenarios and
writes it with a dynamic partition overwrite, so only the dates the batch
holds are replaced. The other jobs read the stored table: a typed scan, the
high-water mark, an incremental scan, per-date counts and a preview.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.operators import labels as L
from txrisk.operators.features import amount_rule, distinct_rows
from txrisk.session import fresh_path
from txrisk.sources import storage
from txrisk.sources.tables import read_table, table_path

DEFAULT_AFTER = dt.date(2025, 5, 9)


def _batch_inputs(spark: SparkSession, data_dir: str):
    batch = read_table(spark, data_dir, "new_transactions")
    terminals = read_table(spark, data_dir, "terminal_profiles", ["TERMINAL_ID"])
    customers = read_table(spark, data_dir, "customer_profiles", ["CUSTOMER_ID"])
    return batch, terminals, customers


def label_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new batch labelled with the three fraud scenarios, inflated amounts and dates included.
    """
    return L.label_transactions(*_batch_inputs(spark, data_dir))


def scenario_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions newly flagged by each scenario in turn, as the labelling run reports them."""
    return L.scenario_counts(L.label_flags(*_batch_inputs(spark, data_dir)))


def amount_rule_label(spark: SparkSession, data_dir: str, limit: float = 220.0) -> DataFrame:
    """Scenario 1 alone: amounts strictly above the limit are fraud."""
    batch = read_table(spark, data_dir, "new_transactions",
                       ["TRANSACTION_ID", "TX_AMOUNT"]).distinct()
    rule = amount_rule(F.col("TX_AMOUNT"), limit)
    return batch.select("TRANSACTION_ID", "TX_AMOUNT", rule.alias("TX_FRAUD"),
                        rule.alias("TX_FRAUD_SCENARIO"))


def compromise_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The terminals and cards compromised on each schedule day of the new batch."""
    batch, terminals, customers = _batch_inputs(spark, data_dir)
    return L.compromise_schedule(terminals, customers, L.batch_days(batch))


def terminal_compromise_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario 2 alone: how many terminal compromises each transaction falls in."""
    flags = L.label_flags(*_batch_inputs(spark, data_dir))
    return flags.select("TRANSACTION_ID", "TERMINAL_ID", F.col("hits").cast("int"),
                        F.when(F.col("hits") > 0, 1).otherwise(0).alias("compromised"))


def customer_compromise_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scenario 3 alone: how many pool days picked each transaction, and its inflated amount."""
    flags = L.label_flags(*_batch_inputs(spark, data_dir))
    return flags.select(
        "TRANSACTION_ID", F.col("picks").cast("int"),
        L.inflate(F.col("TX_AMOUNT"), F.col("picks")).alias("TX_AMOUNT"),
        F.when(F.col("picks") > 0, 1).otherwise(0).alias("compromised"))


def daily_ingest(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Label the new batch and store it in the partitioned table at ``table``
    (a new table in the work folder when none is given).

    Only the dates present in the labelled batch are replaced, even when the
    batch holds only late rows of a date; the files of every other date are
    not touched. Returns the distinct rows of the stored table after the
    run, one per transaction; its latest date is the new mark.
    """
    labelled = L.label_transactions(*_batch_inputs(spark, data_dir))
    table = table or fresh_path(spark, "transactions_table")
    storage.partition_overwrite(labelled, table)
    return distinct_rows(storage.read_partitioned(spark, table, schemas.TRANSACTIONS), "TRANSACTION_ID")


def typed_transaction_scan(spark: SparkSession, data_dir: str,
                           columns: list[str] | None = None) -> DataFrame:
    """The stored transactions read with their declared types, projected onto ``columns``."""
    return read_table(spark, data_dir, "transactions", columns or schemas.TRANSACTION_COLUMNS)


def feature_high_water_mark(spark: SparkSession, data_dir: str,
                            default: dt.date | None = None) -> DataFrame:
    """The latest stored date of the transaction table, or ``default`` when it is missing or empty.
    """
    default = default or dt.date.today() - dt.timedelta(days=1)
    mark = storage.high_water_mark(spark, table_path(data_dir, "transactions"),
                                   schemas.TRANSACTIONS, default)
    return spark.createDataFrame([(mark,)], "mark date")


def incremental_scan(spark: SparkSession, data_dir: str,
                     after: dt.date | None = DEFAULT_AFTER) -> DataFrame:
    """The stored rows dated strictly after ``after`` (all rows without a mark)."""
    return storage.incremental_scan(read_table(spark, data_dir, "transactions"), after)


def partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct transactions and frauds in each stored date."""
    return storage.partition_counts(read_table(
        spark, data_dir, "transactions", ["date", "TRANSACTION_ID", "TX_FRAUD"]))


def daily_fraud_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored date, over distinct transactions: volume, frauds by scenario, amount."""
    tx = read_table(spark, data_dir, "transactions", [
        "TRANSACTION_ID", "date", "TX_AMOUNT", "TX_FRAUD", "TX_FRAUD_SCENARIO"]).distinct()
    return storage.fraud_summary(tx)


def terminal_fraud_ranking(spark: SparkSession, data_dir: str, min_transactions: int = 50,
                           k: int = 20) -> DataFrame:
    """The terminals with the highest fraud rate among the busy ones, for investigators."""
    tx = read_table(spark, data_dir, "transactions",
                    ["TRANSACTION_ID", "TERMINAL_ID", "TX_FRAUD"]).distinct()
    return storage.terminal_fraud_ranking(tx, min_transactions, k)


def preview_rows(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The first ``n`` stored transactions in time order, ranked from 1."""
    return storage.preview(read_table(spark, data_dir, "transactions"),
                           ["TX_DATETIME", "TRANSACTION_ID"], n)


def date_partition_overwrite(spark: SparkSession, data_dir: str,
                             first_until: dt.date = dt.date(2025, 5, 5),
                             second_from: dt.date = dt.date(2025, 5, 3)) -> DataFrame:
    """Two overlapping writes; the dates of the second replace those of the first."""
    tx = read_table(spark, data_dir, "transactions")
    target = fresh_path(spark, "transactions_by_date")
    storage.partition_overwrite(tx.where(F.col("date") <= F.lit(first_until)), target)
    storage.partition_overwrite(tx.where(F.col("date") >= F.lit(second_from)), target)
    return storage.read_partitioned(spark, target, schemas.TRANSACTIONS)
