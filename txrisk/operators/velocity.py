"""What a card and a terminal did in the time up to each request.

A window that slides over a terminal with a large share of all requests would
sit in one task. Instead, each thing to be counted is open from a request until
the next one with the same thing, or until the request leaves the window. The
number of open things at any moment is a running total of openings and
closings, which Spark adds up in ranges of time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.running import running_totals

HOUR = dt.timedelta(hours=1)
# Payments are added in this type, so that one that closes leaves no rounding behind.
MONEY, LARGEST = "decimal(38,12)", 1e16
# Measure, whose it is, and what is counted once per window.
COUNTED = {
    "customer_transactions": ("CUSTOMER_ID", "transaction_id"),
    "customer_terminals": ("CUSTOMER_ID", "TERMINAL_ID"),
    "terminal_customers": ("TERMINAL_ID", "CUSTOMER_ID"),
}
FIGURES = ["customer_transactions", "customer_terminals", "customer_amount", "terminal_customers"]


def openings(requests: DataFrame, window: dt.timedelta) -> DataFrame:
    """(side, id, at, measure, amount, step): each thing opens with a step of 1 and closes with one of -1."""
    def thing(measure: str, side: str, member: Column, amount: Column) -> Column:
        return F.struct(F.lit(measure).alias("measure"), F.lit(side).alias("side"), F.col(side).alias("id"),
                        member.alias("member"), amount.alias("amount"))

    nothing = F.lit(None).cast("double")
    things = [thing(name, side, F.col(member), nothing) for name, (side, member) in COUNTED.items()]
    things.append(thing("customer_amount", "CUSTOMER_ID", F.col("transaction_id"), F.col("TX_AMOUNT")))
    # The requests that this call is about, each for itself.
    things += [F.when(F.col("fresh"), thing("fresh", side, F.col("request_id"), nothing))
               for side in ("CUSTOMER_ID", "TERMINAL_ID")]
    rows = requests.select("received_at", F.explode(F.array_compact(F.array(*things))).alias("t")).select(
        "received_at", "t.*").distinct()
    following = F.lead("received_at").over(
        Window.partitionBy("measure", "side", "id", "member", "amount").orderBy("received_at"))
    leaves = F.col("received_at") + F.lit(window)
    steps = F.array(F.struct(F.col("received_at").alias("at"), F.lit(1).alias("step")),
                    F.struct(F.col("closes").alias("at"), F.lit(-1).alias("step")))
    return rows.withColumn("closes", F.least(following, leaves)).select("measure", "side", "id", "amount", F.explode(steps).alias("s")).select(
        "measure", "side", "id", "amount", "s.*")


def request_velocity(requests: DataFrame, window: dt.timedelta = HOUR) -> DataFrame:
    """Figures over the ``window`` up to each request, for those that a fresh request can have changed.

    ``requests`` are valid ones with ``received_at`` and a boolean ``fresh``. A
    window leaves out its own start and holds all requests of its last moment.
    Retries of a payment count once. Amounts from 1e16 on are added as
    floating-point numbers, smaller ones to ten decimals.
    """
    large = F.abs("amount") >= LARGEST
    step, amount = F.col("step"), F.col("measure") == "customer_amount"
    sums = {name: F.sum(F.when(F.col("measure") == name, step).otherwise(0)) for name in [*COUNTED, "fresh"]}
    sums |= {
        "small": F.sum(F.when(amount & ~large, F.col("amount").cast(MONEY) * step).otherwise(0)).cast(MONEY),
        "large": F.sum(F.when(amount & large, F.col("amount") * step).otherwise(0.0)),
        "larges": F.sum(F.when(amount & large, step).otherwise(0))}
    moments = openings(requests, window).groupBy("side", "id", "at").agg(*(s.alias(n) for n, s in sums.items()))
    totals = running_totals(moments, ["side", "id"], "at", list(sums))

    def at_side(side: str, **columns: Column) -> DataFrame:
        return totals.where(F.col("side") == side).select(
            F.col("id").alias(side), F.col("at").alias("received_at"), *(c.alias(n) for n, c in columns.items()))

    paid = F.col("small_to").cast("double") + F.when(F.col("larges_to") > 0, F.col("large_to")).otherwise(0.0)
    cards = at_side("CUSTOMER_ID", customer_transactions=F.col("customer_transactions_to"), _card=F.col("fresh_to"),
                    customer_terminals=F.col("customer_terminals_to"), customer_amount=paid)
    places = at_side("TERMINAL_ID", terminal_customers=F.col("terminal_customers_to"), _place=F.col("fresh_to"))
    return requests.join(cards, ["CUSTOMER_ID", "received_at"]).join(places, ["TERMINAL_ID", "received_at"]).where(
        "_card > 0 OR _place > 0").select("request_id", *FIGURES)
