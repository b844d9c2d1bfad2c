"""Jobs that continue earlier work: streams with a lasting folder, scoring from stored lookups."""

import datetime as dt
import math
import shutil


from txrisk import FEATURE_NAMES
from txrisk.operators import alerts, models
from txrisk.operators.features import feature_columns

MESSAGES = "partition int, offset long, timestamp timestamp_ntz, topic string, value string"
NOW = dt.datetime(2025, 5, 1)


def test_cards_are_ranked_per_date(spark):
    day, later = NOW, NOW + dt.timedelta(days=1)
    rows = [(1, day, 10, 5, 4.0, 0, 0), (2, day, 10, 5, 9.0, 0, 0), (3, day, 11, 5, 9.0, 0, 0),
            (4, later, 11, 5, 3.0, 0, 1), (5, day, 12, 5, 1.0, 0, 0), (6, day, 99, 5, 9.0, 0, 0),
            (7, day, 10, 5, None, 0, 0)]
    tx = spark.createDataFrame(rows, "TRANSACTION_ID long, TX_DATETIME timestamp_ntz, CUSTOMER_ID long, "
                               "TERMINAL_ID long, TX_AMOUNT double, TX_TIME_SECONDS long, TX_TIME_DAYS int")
    customers = spark.createDataFrame([(c, 2.0, 1) for c in (10, 11, 12)], "CUSTOMER_ID long, "
                                      "f_mean_customer_TX_AMOUNT double, f_unq_terminals_per_customer long")
    terminals = spark.createDataFrame([(5, 2.0)], "TERMINAL_ID long, f_mean_terminal_TX_AMOUNT double")
    # The margin is the amount less two, so amounts above two are alerts.
    model = models.LogisticModel("amount", 1, "Production", tuple(FEATURE_NAMES), (0.0,) * 7, (1.0,) * 7,
                                 tuple(float(n == "f_TX_AMOUNT") for n in FEATURE_NAMES), -2.0, 0.5, NOW)
    scored = alerts.scored_transactions(tx, customers, terminals, model)
    assert {r["TRANSACTION_ID"]: r["reason"] for r in scored.where("reason IS NOT NULL").collect()} == {
        6: "unknown_entity", 7: "null_feature"}
    got = sorted(tuple(r) for r in alerts.ranked_cards(scored).collect())
    assert got == [(day.date(), 10, 2, 13.0, 7.0, 1), (day.date(), 11, 1, 9.0, 7.0, 2),
                   (later.date(), 11, 1, 3.0, 1.0, 1)]


def test_approximate_features_count_few_terminals_exactly(spark):
    tx = spark.createDataFrame([(i, i % 3, i % 6, 1.0, i) for i in range(60)], "TRANSACTION_ID long, "
                               "CUSTOMER_ID long, TERMINAL_ID long, TX_AMOUNT double, TX_TIME_SECONDS long")
    found = feature_columns(tx, approx=True).select("f_unq_terminals_per_customer").distinct().collect()
    assert [r[0] for r in found] == [2]
