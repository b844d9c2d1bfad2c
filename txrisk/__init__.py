"""txrisk: card-payment fraud analytics on Spark.

Functions from DataFrames to DataFrames that label transaction batches, keep
date-partitioned transaction and feature tables up to date, train and
evaluate logistic fraud models, compare a candidate model with the one in
production by bootstrap, and score transactions in batch or as a stream.
"""

FEATURE_NAMES = [
    "f_TX_AMOUNT",
    "f_TX_TIME_SECONDS",
    "f_mean_customer_TX_AMOUNT",
    "f_mean_terminal_TX_AMOUNT",
    "f_unq_terminals_per_customer",
    "f_customer_amount_ratio",
    "f_terminal_amount_ratio",
]
