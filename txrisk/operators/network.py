"""How close each card and terminal is to known fraud, over the network that payments form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OWN_WEIGHT = 0.15
TOLERANCE = 5e-4


def network_risk(tx: DataFrame, store: Callable[[DataFrame, str], DataFrame], own_weight: float = OWN_WEIGHT,
                 tolerance: float = TOLERANCE) -> DataFrame:
    """One row per card and terminal: payments, own share of frauds and risk.

    A node's risk is ``own_weight`` times its own share of frauds, plus the rest
    times the mean risk of its partners over its payments. Payments without a
    card or terminal link nothing and are left out. ``store`` writes a table and
    reads it back; every round ends with it.

    The risk of the terminals is a sum of terms, each of which follows from the
    one before by a step to the cards and back. If no term is more than ``high``
    times the one before it, nor less than ``low`` times, the same holds for all
    later terms, so the rest of the sum lies between two geometric series. The
    rounds end when the two agree within ``tolerance`` of every risk.
    """
    links = store(tx.where("CUSTOMER_ID IS NOT NULL AND TERMINAL_ID IS NOT NULL").groupBy("CUSTOMER_ID", "TERMINAL_ID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("TX_FRAUD") == 1).alias("frauds")), "payment-links")

    def nodes(key: str) -> DataFrame:
        share = F.sum("frauds") / F.sum("n")
        return links.groupBy(key).agg(F.sum("n").alias("transactions"), share.alias("fraud_share"),
                                      (own_weight * share).alias("term"))

    def received(values: DataFrame, partner: str, node: str) -> DataFrame:
        """(node, term): what a node gets from the terms of its partners."""
        return links.join(values.select(partner, "term"), partner).groupBy(node).agg(
            ((1 - own_weight) * F.sum(F.col("n") * F.col("term")) / F.sum("n")).alias("term"))

    cards, terminals = store(nodes("CUSTOMER_ID"), "cards"), store(nodes("TERMINAL_ID"), "terminals")
    from_cards = received(cards, "CUSTOMER_ID", "TERMINAL_ID").withColumnRenamed("term", "_more")
    terms = store(terminals.join(from_cards, "TERMINAL_ID").select(
        "TERMINAL_ID", (F.col("term") + F.col("_more")).alias("term")).withColumn("risk", F.col("term")), "risk-terms")
    rest = 0.0
    while True:
        following = received(received(terms, "TERMINAL_ID", "CUSTOMER_ID"), "CUSTOMER_ID", "TERMINAL_ID")
        last = terms.select("TERMINAL_ID", "risk", F.col("term").alias("_last"))
        terms = store(last.join(following, "TERMINAL_ID").withColumn("risk", F.col("risk") + F.col("term")), "risk-terms")
        reached = terms.where("term > 0")
        low, high, share, new = reached.agg(
            F.min(F.try_divide("term", "_last")), F.max(F.try_divide("term", "_last")),
            F.max(F.col("term") / F.col("risk")), F.count_if(F.col("_last") == 0)).first()
        if low is None and not new:
            break
        if not new and high < 1:
            least, most = low / (1 - low), high / (1 - high)
            if (most - least) * share <= 2 * tolerance:
                rest = (least + most) / 2
                break
    risks = store(terms.select("TERMINAL_ID", (F.col("risk") + rest * F.col("term")).alias("term")), "terminal-risks")
    at_cards = cards.withColumnRenamed("term", "_own").join(received(risks, "TERMINAL_ID", "CUSTOMER_ID"), "CUSTOMER_ID")

    def report(rows: DataFrame, kind: str, key: str, risk: Column) -> DataFrame:
        return rows.select(F.lit(kind).alias("kind"), F.col(key).alias("entity_id"), "transactions", "fraud_share",
                           F.least(risk, F.lit(1.0)).alias("risk"))

    return report(at_cards, "customer", "CUSTOMER_ID", F.col("_own") + F.col("term")).unionByName(
        report(terminals.drop("term").join(risks, "TERMINAL_ID"), "terminal", "TERMINAL_ID", F.col("term")))
