"""Cards to look at first: transactions a model flags, ranked per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk import FEATURE_NAMES
from txrisk.operators.models import LogisticModel, probability
from txrisk.operators.requests import request_features, with_request_lookups
from txrisk.operators.synth import transaction_ids


def scored_transactions(tx: DataFrame, customers: DataFrame, terminals: DataFrame,
                        model: LogisticModel) -> DataFrame:
    """Transactions with ``margin``, ``alert`` and ``reason``.

    ``reason`` says why a transaction cannot be scored: ``unknown_entity`` (its
    customer or terminal is in no lookup) or ``null_feature``. It is null for
    scored transactions; the others have neither margin nor alert.
    """
    rows = request_features(with_request_lookups(tx, customers, terminals))
    known = F.col("_known_customer") & F.col("_known_terminal")
    missing = F.exists(F.array(*(F.col(n).cast("double") for n in FEATURE_NAMES)), F.isnull)
    rows = rows.withColumn("reason", F.when(~known, "unknown_entity").when(missing, "null_feature"))
    margin = F.when(F.col("reason").isNull(), model.feature_margin())
    return rows.withColumn("margin", margin).withColumn(
        "alert", probability(F.col("margin")) > model.threshold).select(
        *tx.columns, "margin", "alert", "reason")


def ranked_cards(scored: DataFrame) -> DataFrame:
    """Cards with alerts per calendar date, ranked by their highest margin.

    Most rows of a batch share one date, so the ranks come from gap-free
    numbers over all cards instead of a window that holds a whole date.
    """
    cards = scored.where("alert").groupBy(F.to_date("TX_DATETIME").alias("date"), "CUSTOMER_ID").agg(
        F.count(F.lit(1)).alias("alerts"), F.sum("TX_AMOUNT").alias("alert_amount"),
        F.max("margin").alias("top_margin"))
    numbered = transaction_ids(cards.withColumn("_order", -F.col("top_margin")),
                               ["date", "_order", "CUSTOMER_ID"], out="_number")
    first = numbered.groupBy("date").agg(F.min("_number").alias("_first"))
    return numbered.join(first, "date").select(
        "date", "CUSTOMER_ID", "alerts", "alert_amount", "top_margin",
        (F.col("_number") - F.col("_first") + 1).cast("int").alias("rank"))
