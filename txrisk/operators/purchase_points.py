"""Where card data was probably stolen: terminals that too many compromised cards have in common."""

from __future__ import annotations

from math import lgamma

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CARD_FRAUD = 3


def log_choose(n: int, k: int) -> float:
    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def upper_tail(total: int, marked: int, drawn: int, least: int) -> float:
    """Chance of at least ``least`` marked cards among ``drawn`` of ``total`` without replacement."""
    first, last = max(least, drawn + marked - total, 0), min(drawn, marked)
    if least <= max(drawn + marked - total, 0):
        return 1.0
    if first > last:
        return 0.0
    # Each term follows from the one before it, in logarithms, so that none is lost to rounding.
    found = np.arange(first, last, dtype=float)
    steps = np.log((marked - found) * (drawn - found) / ((found + 1) * (total - marked - drawn + found + 1)))
    logs = log_choose(marked, first) + log_choose(total - marked, drawn - first) - log_choose(total, drawn) + np.append(
        0.0, np.cumsum(steps))
    return float(min(1.0, np.exp(logs).sum()))


def common_purchase_points(tx: DataFrame) -> DataFrame:
    """One row per terminal where a card paid before it was compromised.

    A card is compromised from the date of its first card fraud on; what it paid
    before then, and all that other cards paid, is clean. ``cards`` and
    ``compromised`` count distinct cards with clean payments at the terminal,
    ``expected`` is the number of compromised ones that chance would give, and
    ``p_value`` the chance of at least as many.
    """
    first = tx.where(F.col("TX_FRAUD_SCENARIO") == CARD_FRAUD).groupBy("CUSTOMER_ID").agg(F.min("date").alias("_since"))
    clean = tx.join(first, "CUSTOMER_ID", "left").where(F.col("_since").isNull() | (F.col("date") < F.col("_since")))
    # One row per card and terminal, however often the card paid there.
    pairs = clean.select("CUSTOMER_ID", "TERMINAL_ID", F.col("_since").isNotNull().alias("_marked")).distinct()
    total, marked = pairs.select("CUSTOMER_ID", "_marked").distinct().agg(
        F.count(F.lit(1)), F.count_if("_marked")).first()
    points = pairs.groupBy("TERMINAL_ID").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("_marked").alias("compromised")).where("compromised > 0")

    @F.pandas_udf("double")
    def tail(cards: pd.Series, compromised: pd.Series) -> pd.Series:
        return pd.Series([upper_tail(total, marked, int(n), int(k)) for n, k in zip(cards, compromised)], dtype="float64")

    return points.select("TERMINAL_ID", "cards", "compromised", (
        F.col("cards") * F.lit(float(marked)) / F.lit(float(max(total, 1)))).alias("expected"),
        tail("cards", "compromised").alias("p_value"))
