"""Jobs of the transaction simulator, run over the stored profile tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.operators import labels, spatial, synth
from txrisk.session import fresh_path
from txrisk.sources import storage
from txrisk.sources.tables import read_table

BATCH_ORIGIN = dt.datetime(2025, 5, 13)


def _profiles(spark: SparkSession, data_dir: str):
    customers = read_table(spark, data_dir, "customer_profiles").distinct()
    terminals = read_table(spark, data_dir, "terminal_profiles").distinct()
    return customers, terminals


def customer_profiles_draw(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fresh synthetic profiles for the stored customer keys."""
    ids = read_table(spark, data_dir, "customer_profiles", ["CUSTOMER_ID"]).distinct()
    return synth.customer_profiles(ids, seed)


def terminal_profiles_draw(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Fresh synthetic positions for the stored terminal keys."""
    ids = read_table(spark, data_dir, "terminal_profiles", ["TERMINAL_ID"]).distinct()
    return synth.terminal_profiles(ids, seed)


def radius_join(spark: SparkSession, data_dir: str, r: float = spatial.RADIUS) -> DataFrame:
    """Every (customer, terminal) pair closer than ``r``, with the distance."""
    return spatial.radius_join(*_profiles(spark, data_dir), r)


def available_terminals(spark: SparkSession, data_dir: str, r: float = spatial.RADIUS) -> DataFrame:
    """Every customer with its ascending list of terminals within ``r``."""
    customers, terminals = _profiles(spark, data_dir)
    near = spatial.radius_join(customers, terminals, r, gathered=True)
    return spatial.available_terminals(customers, near).select("CUSTOMER_ID", "available_terminals", "nb_terminals")


def enriched_profiles(spark: SparkSession, data_dir: str, r: float = spatial.RADIUS) -> DataFrame:
    """Distinct customer profiles with their nearby-terminal lists."""
    customers, terminals = _profiles(spark, data_dir)
    return spatial.available_terminals(customers, spatial.radius_join(customers, terminals, r, gathered=True))


def profile_snapshot_write(spark: SparkSession, data_dir: str,
                           target: str | None = None) -> DataFrame:
    """Write the enriched customer profiles as a snapshot replacing the target."""
    target = target or fresh_path(spark, "customer_profiles_snapshot")
    storage.snapshot_write(enriched_profiles(spark, data_dir), target)
    cols = [f.name for f in schemas.CUSTOMER_PROFILES.fields] + ["available_terminals",
                                                                  "nb_terminals"]
    return spark.read.parquet(target).select(*cols)


def _expanded(customers: DataFrame, terminals: DataFrame, n_days: int, seed: int) -> DataFrame:
    """``n_days`` of transactions of the customers at their terminals within the radius."""
    drawn = synth.daily_attempts(customers, n_days, seed)
    lists = spatial.available_terminals(drawn, spatial.radius_join(drawn, terminals, gathered=True))
    return synth.expand_transactions(lists, n_days, seed)


def transactions_expand(spark: SparkSession, data_dir: str, n_days: int = 7,
                        seed: int = 42) -> DataFrame:
    """Simulated daily transactions of the stored customers at their nearby terminals."""
    customers, terminals = _profiles(spark, data_dir)
    return _expanded(customers, terminals, n_days, seed)


def time_columns(spark: SparkSession, data_dir: str,
                 origin: dt.datetime = BATCH_ORIGIN) -> DataFrame:
    """Simulated transactions with timestamps and dates from the batch origin."""
    return synth.time_columns(transactions_expand(spark, data_dir), origin)


def transaction_ids(spark: SparkSession, data_dir: str, start: int = 0) -> DataFrame:
    """The new batch renumbered with gap-free IDs in time order from ``start``."""
    batch = read_table(spark, data_dir, "new_transactions", [
        "TRANSACTION_ID", "TX_DATETIME", "CUSTOMER_ID"]).distinct()
    numbered = synth.transaction_ids(batch, ["TX_DATETIME", "CUSTOMER_ID", "TRANSACTION_ID"], start)
    return numbered.select("TRANSACTION_ID", "TX_DATETIME", "new_id")


def simulated_daily_batch(spark: SparkSession, data_dir: str, n_days: int = 7,
                          origin: dt.datetime = BATCH_ORIGIN, start_id: int = 0,
                          seed: int = 42) -> DataFrame:
    """The daily simulation end to end, from the stored profile keys.

    New profiles are drawn for the customer and terminal keys, each customer
    gets its terminals within the radius, ``n_days`` of transactions are
    simulated and stamped from ``origin``, numbered gap-free in time order
    from ``start_id`` and labelled with the three fraud scenarios. The result
    has the stored table's layout, ready for the date-partitioned write.
    """
    customer_ids = read_table(spark, data_dir, "customer_profiles", ["CUSTOMER_ID"]).distinct()
    terminal_ids = read_table(spark, data_dir, "terminal_profiles", ["TERMINAL_ID"]).distinct()
    customers = synth.customer_profiles(customer_ids, seed)
    terminals = synth.terminal_profiles(terminal_ids, seed)
    batch = synth.time_columns(_expanded(customers, terminals, n_days, seed), origin)
    order = ["TX_DATETIME", "CUSTOMER_ID", "TERMINAL_ID", "TX_AMOUNT"]
    numbered = synth.transaction_ids(batch, order, start_id, out="TRANSACTION_ID")
    raw = numbered.select(*[F.col(f.name).cast(f.dataType) for f in schemas.RAW_TRANSACTIONS.fields])
    return labels.label_transactions(raw, terminal_ids, customer_ids, seed=seed)
