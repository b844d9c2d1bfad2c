"""Synthetic profiles and transactions as table-to-table operators.

Every draw is keyed (see ``txrisk.functions.draws``), so the same seed and
keys give the same rows however the input is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.draws import DEFAULT_SEED, normal, poisson, round_cents, u
from txrisk.session import work_root

SECONDS_PER_DAY = 86400
# Time of day of a transaction: Normal(noon, 20000 seconds).
DAY_MEAN_SECOND = 43200.0
DAY_STD_SECONDS = 20000.0


def customer_profiles(ids: DataFrame, seed: int = DEFAULT_SEED,
                      key: str = "CUSTOMER_ID") -> DataFrame:
    """Home position U(0,100)^2, mean amount U(5,100), std = mean / 2, rate U(0,4)."""
    k = F.col(key)
    mean_amount = F.lit(5.0) + F.lit(95.0) * u("c_mean", k, seed=seed)
    return ids.select(
        k.cast("bigint").alias("CUSTOMER_ID"),
        (F.lit(100.0) * u("c_x", k, seed=seed)).alias("x_customer_id"),
        (F.lit(100.0) * u("c_y", k, seed=seed)).alias("y_customer_id"),
        mean_amount.alias("mean_amount"),
        (mean_amount / F.lit(2.0)).alias("std_amount"),
        (F.lit(4.0) * u("c_rate", k, seed=seed)).alias("mean_nb_tx_per_day"),
    )


def terminal_profiles(ids: DataFrame, seed: int = DEFAULT_SEED,
                      key: str = "TERMINAL_ID") -> DataFrame:
    """Position U(0,100)^2."""
    k = F.col(key)
    return ids.select(
        k.cast("bigint").alias("TERMINAL_ID"),
        (F.lit(100.0) * u("t_x", k, seed=seed)).alias("x_terminal_id"),
        (F.lit(100.0) * u("t_y", k, seed=seed)).alias("y_terminal_id"),
    )


def daily_attempts(profiles: DataFrame, n_days: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``attempts``: how many payments each customer tries on each day, Poisson(rate)."""
    draws = [poisson(F.col("mean_nb_tx_per_day"), u("tx_count", "CUSTOMER_ID", F.lit(day), seed=seed))
             for day in range(n_days)]
    return profiles.withColumn("attempts", F.array(*draws).cast("array<int>"))


def expand_transactions(profiles: DataFrame, n_days: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Daily transactions of each customer with nearby terminals.

    Per customer and day: Poisson(rate) attempts; an attempt's second of day
    is Normal(43200, 20000) truncated toward zero and kept when strictly
    inside the day; its amount is Normal(mean, std), replaced by
    U(0, 2 * mean) when negative and rounded to cents half to even; its
    terminal is a uniform pick among the available ones. Profiles may come with
    their ``daily_attempts``, drawn before they got long lists of terminals.
    """
    c, day, a = F.col("CUSTOMER_ID"), F.col("day"), F.col("attempt")
    with_terms = profiles.where(F.col("nb_terminals") > 0)
    if n_days <= 0:
        return with_terms.limit(0).select(
            "CUSTOMER_ID", F.lit(None).cast("bigint").alias("TERMINAL_ID"),
            F.lit(None).cast("double").alias("TX_AMOUNT"),
            F.lit(None).cast("bigint").alias("TX_TIME_SECONDS"),
            F.lit(None).cast("int").alias("TX_TIME_DAYS"))
    if "attempts" not in with_terms.columns:
        with_terms = daily_attempts(with_terms, n_days, seed)
    counted = with_terms.select(
        "CUSTOMER_ID", "mean_amount", "std_amount", "available_terminals", "nb_terminals",
        F.posexplode("attempts").alias("day", "attempts"))
    # posexplode of a repeated array yields attempts 1..n, and none for n = 0,
    # without a filter that would evaluate the Poisson draw a second time.
    attempts = counted.select(
        "*", F.posexplode(F.array_repeat(F.lit(0), F.col("attempts"))).alias("pos", "_z")
    ).withColumn("attempt", F.col("pos") + F.lit(1))
    second = normal(u("tx_t1", c, day, a, seed=seed), u("tx_t2", c, day, a, seed=seed),
                    DAY_MEAN_SECOND, DAY_STD_SECONDS).cast("long")
    raw_amount = normal(u("tx_a1", c, day, a, seed=seed), u("tx_a2", c, day, a, seed=seed),
                        F.col("mean_amount"), F.col("std_amount"))
    fallback = F.lit(2.0) * F.col("mean_amount") * u("tx_neg", c, day, a, seed=seed)
    pick = F.floor(u("tx_term", c, day, a, seed=seed) * F.col("nb_terminals")).cast("int") + 1
    rows = attempts.select(
        "CUSTOMER_ID", "day", second.alias("t"),
        F.element_at("available_terminals", pick).alias("TERMINAL_ID"),
        round_cents(F.when(raw_amount < 0, fallback).otherwise(raw_amount)).alias("TX_AMOUNT"),
    ).where((F.col("t") > 0) & (F.col("t") < SECONDS_PER_DAY))
    return rows.select(
        "CUSTOMER_ID", F.col("TERMINAL_ID").cast("bigint"), "TX_AMOUNT",
        (F.col("t") + F.lit(SECONDS_PER_DAY) * F.col("day")).cast("bigint")
        .alias("TX_TIME_SECONDS"),
        F.col("day").cast("int").alias("TX_TIME_DAYS"),
    )


def time_columns(tx: DataFrame, origin: dt.datetime) -> DataFrame:
    """TX_DATETIME = origin + TX_TIME_SECONDS (no time zone) and its calendar date."""
    stamp = F.timestamp_add("SECOND", F.col("TX_TIME_SECONDS"),
                            F.lit(origin).cast("timestamp_ntz"))
    return tx.withColumn("TX_DATETIME", stamp).withColumn("date", F.to_date("TX_DATETIME"))


def transaction_ids(tx: DataFrame, order: list[str], start: int = 0,
                    out: str = "new_id") -> DataFrame:
    """Gap-free IDs from ``start`` in ``order``, which must be a total order.

    The rows are range-partitioned on the order and sorted within each
    partition; per-partition row counts (one number per partition) give each
    partition's first ID, and a row's ID is that offset plus its position in
    the partition. No global window puts the table in one task. The
    partitioned rows are checkpointed so that both passes, and any retry,
    see the same partitions.
    """
    work_root(tx.sparkSession)
    ranged = tx.repartitionByRange(*order).sortWithinPartitions(*order).withColumns({
        "_part": F.spark_partition_id(),
        "_mono": F.monotonically_increasing_id(),
    }).checkpoint()
    local = F.col("_mono") - (F.col("_part").cast("long") * F.lit(1 << 33))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1))).alias("_off"))
    joined = ranged.join(F.broadcast(offsets), "_part")
    return joined.withColumn(out, F.lit(start) + F.coalesce(F.col("_off"), F.lit(0)) + local).drop(
        "_part", "_mono", "_off")
