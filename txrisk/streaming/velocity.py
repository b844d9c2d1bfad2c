"""Running figures on bursts: what a request's card and terminal did in the hour up to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.velocity import FIGURES, request_velocity
from txrisk.sources.storage import partition_values

REQUESTS = ("request_id long, received_at timestamp_ntz, transaction_id long, TX_AMOUNT double, TERMINAL_ID long, "
            "CUSTOMER_ID long, hour long, batch long")
RESULT = "request_id long, customer_transactions long, customer_terminals long, customer_amount double, terminal_customers long"


def velocity_batches(path: str):
    """A ``foreachBatch`` function that gives each request's figures and corrects earlier ones.

    Requests are kept by hour of arrival. A micro-batch adds its own and reads the
    hours next to them, since a late request counts in the windows of the hour
    after it. The figures that it gives or changes go to a folder of its own. A
    replayed batch overwrites its first attempt and sees no later requests.
    """
    kept = f"{path}/requests"

    def run(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        # Without a time zone, in which an hour could be missing or come twice.
        hour = F.unix_date(F.to_date("received_at")) * 24 + F.hour("received_at")
        batch.withColumns({"hour": hour, "batch": F.lit(number)}).select(
            *(field.split()[0] for field in REQUESTS.split(", "))).write.partitionBy("hour", "batch").option(
            "partitionOverwriteMode", "dynamic").mode("overwrite").parquet(kept)
        stored = {int(value) for value in partition_values(spark, kept, "hour")}
        touched = {h for h in stored if str(number) in partition_values(spark, f"{kept}/hour={h}", "batch")}
        near = sorted(stored & {h + step for h in touched for step in (-1, 0, 1)})
        if near:
            rows = spark.read.schema(REQUESTS).option("basePath", kept).parquet(*(f"{kept}/hour={h}" for h in near))
            known = rows.where(F.col("batch") <= number).withColumn("fresh", F.col("batch") == number)
            request_velocity(known).write.mode("overwrite").parquet(f"{path}/figures/batch={number}")

    return run


def latest_figures(spark: SparkSession, path: str) -> DataFrame:
    """One row per valid request with its figures from the last batch that changed them."""
    if not partition_values(spark, f"{path}/figures", "batch"):
        return spark.createDataFrame([], RESULT)
    rows = spark.read.schema(f"{RESULT}, batch long").parquet(f"{path}/figures")
    return rows.groupBy("request_id").agg(F.max_by(F.struct(*FIGURES), "batch").alias("f")).select("request_id", "f.*")
