"""Declared schemas of the stored tables and messages."""

from pyspark.sql import types as T

CUSTOMER_PROFILES = T.StructType([
    T.StructField("CUSTOMER_ID", T.LongType()),
    T.StructField("x_customer_id", T.DoubleType()),
    T.StructField("y_customer_id", T.DoubleType()),
    T.StructField("mean_amount", T.DoubleType()),
    T.StructField("std_amount", T.DoubleType()),
    T.StructField("mean_nb_tx_per_day", T.DoubleType()),
])

TERMINAL_PROFILES = T.StructType([
    T.StructField("TERMINAL_ID", T.LongType()),
    T.StructField("x_terminal_id", T.DoubleType()),
    T.StructField("y_terminal_id", T.DoubleType()),
])

RAW_TRANSACTIONS = T.StructType([
    T.StructField("TRANSACTION_ID", T.LongType()),
    T.StructField("TX_DATETIME", T.TimestampNTZType()),
    T.StructField("CUSTOMER_ID", T.LongType()),
    T.StructField("TERMINAL_ID", T.LongType()),
    T.StructField("TX_AMOUNT", T.DoubleType()),
    T.StructField("TX_TIME_SECONDS", T.LongType()),
    T.StructField("TX_TIME_DAYS", T.IntegerType()),
])

TRANSACTIONS = T.StructType(RAW_TRANSACTIONS.fields + [
    T.StructField("TX_FRAUD", T.IntegerType()),
    T.StructField("TX_FRAUD_SCENARIO", T.IntegerType()),
    T.StructField("date", T.DateType()),
])

FEATURE_MESSAGES = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("topic", T.StringType()),
    T.StructField("value", T.StringType()),
])

API_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("transaction_id", T.StringType()),
    T.StructField("body", T.StringType()),
])

MODEL_REGISTRY = T.StructType([
    T.StructField("model_name", T.StringType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("stage", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("feature_names", T.ArrayType(T.StringType())),
    T.StructField("means", T.ArrayType(T.DoubleType())),
    T.StructField("stds", T.ArrayType(T.DoubleType())),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("threshold", T.DoubleType()),
])

TABLES = {
    "customer_profiles": CUSTOMER_PROFILES,
    "terminal_profiles": TERMINAL_PROFILES,
    "transactions": TRANSACTIONS,
    "new_transactions": RAW_TRANSACTIONS,
    "feature_messages": FEATURE_MESSAGES,
    "api_requests": API_REQUESTS,
    "model_registry": MODEL_REGISTRY,
}

TRANSACTION_COLUMNS = [f.name for f in TRANSACTIONS.fields]
