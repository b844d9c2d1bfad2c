"""Jobs over the stored transactions: group statistics, ratios and features.

Each job takes a session and the folder that holds the tables and returns
its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk import FEATURE_NAMES
from txrisk.operators import features as feat
from txrisk.operators.scaling import standard_scale as scale_arrays
from txrisk.session import fresh_path
from txrisk.sources.tables import read_table


def stored_transactions(spark: SparkSession, data_dir: str, columns=None, together: str | None = None) -> DataFrame:
    """The stored transactions with exact repeats dropped (see ``distinct_rows``)."""
    return feat.distinct_rows(read_table(spark, data_dir, "transactions", columns), together)


def customer_mean_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction with its customer's mean amount over all of the customer's rows.
    """
    tx = stored_transactions(spark, data_dir,
                             ["TRANSACTION_ID", "CUSTOMER_ID", "TX_AMOUNT"])
    return feat.customer_mean(tx).select(
        "TRANSACTION_ID", "CUSTOMER_ID", "TX_AMOUNT", "customer_mean")


def terminal_mean_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction with its terminal's mean amount over all of the terminal's rows.
    """
    tx = stored_transactions(spark, data_dir,
                             ["TRANSACTION_ID", "TERMINAL_ID", "TX_AMOUNT"])
    return feat.terminal_mean(tx).select(
        "TRANSACTION_ID", "TERMINAL_ID", "TX_AMOUNT", "terminal_mean")


def distinct_terminals_exact(spark: SparkSession, data_dir: str,
                             over: str = "customer") -> DataFrame:
    """Every distinct transaction with the exact number of distinct terminals of its customer (or,
    with ``over='terminal'``, of its own terminal, which is 1).
    """
    tx = stored_transactions(spark, data_dir,
                             ["TRANSACTION_ID", "CUSTOMER_ID", "TERMINAL_ID"])
    return feat.distinct_terminals(tx, over=over).select(
        "TRANSACTION_ID", "CUSTOMER_ID", "distinct_terminals")


def distinct_terminals_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct transaction with a HyperLogLog estimate of its customer's distinct terminals.
    """
    tx = stored_transactions(spark, data_dir,
                             ["TRANSACTION_ID", "CUSTOMER_ID", "TERMINAL_ID"])
    return feat.distinct_terminals(tx, approx=True).select(
        "TRANSACTION_ID", "CUSTOMER_ID", "distinct_terminals")


def amount_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each amount divided by its customer's and its terminal's mean amount; null when a mean is 0.
    """
    tx = stored_transactions(spark, data_dir,
                             ["TRANSACTION_ID", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT"])
    return feat.amount_screen(tx).select(
        "TRANSACTION_ID", "f_customer_amount_ratio", "f_terminal_amount_ratio")


def amount_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The amount rule, both group means and both ratios of every distinct transaction: which
    payments are far above their card's and terminal's usual amounts.
    """
    tx = stored_transactions(spark, data_dir,
                             ["TRANSACTION_ID", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT"])
    return feat.amount_screen(tx)


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features of every distinct stored transaction."""
    tx = stored_transactions(spark, data_dir, [
        "TRANSACTION_ID", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT", "TX_TIME_SECONDS",
        "TX_FRAUD", "TX_FRAUD_SCENARIO", "date"], "CUSTOMER_ID")
    return feat.feature_columns(tx)


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven model features of every distinct stored transaction, in model order."""
    return feature_rows(spark, data_dir).select("TRANSACTION_ID", "TX_FRAUD", *FEATURE_NAMES)


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven features packed into one array per transaction; null when any feature is null."""
    return feat.assemble(feature_rows(spark, data_dir)).select(
        "TRANSACTION_ID", "TX_FRAUD", "features")


def standard_scale(spark: SparkSession, data_dir: str, scaler: str | None = None) -> DataFrame:
    """The assembled features standardised to mean 0 and sample deviation 1 per position.

    The fitted means and deviations are written to the folder ``scaler``, a new
    one by default, so that later rows can be put on the same scale.
    """
    # Written once: the fit and the scaled rows both read them.
    assembled = fresh_path(spark, "assembled")
    feat.assemble(feature_rows(spark, data_dir)).select("TRANSACTION_ID", "features").write.parquet(assembled)
    scaled, fitted = scale_arrays(spark.read.parquet(assembled))
    spark.createDataFrame(
        [(i, *pair) for i, pair in enumerate(zip(fitted.means, fitted.stds))], "position int, mean double, sd double"
    ).write.parquet(scaler or fresh_path(spark, "scaler"))
    return scaled.select("TRANSACTION_ID", "scaledFeatures")


def customer_lookup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and write the per-customer lookup of the scoring service."""
    tx = stored_transactions(spark, data_dir, ["TRANSACTION_ID", "CUSTOMER_ID", "TERMINAL_ID",
                                               "TX_AMOUNT"])
    target = target or fresh_path(spark, "customer_lookup")
    feat.customer_lookup(tx).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def terminal_lookup(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Build and write the per-terminal lookup of the scoring service."""
    tx = stored_transactions(spark, data_dir, ["TRANSACTION_ID", "TERMINAL_ID", "TX_AMOUNT"])
    target = target or fresh_path(spark, "terminal_lookup")
    feat.terminal_lookup(tx).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)
