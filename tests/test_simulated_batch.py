"""The simulated daily batch: laws that tie its steps together."""

from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.plans import simulation


def test_simulated_batch_is_a_labelled_gap_free_batch(spark, sf0001):
    batch = simulation.simulated_daily_batch(spark, sf0001).toPandas()
    assert list(batch.columns) == [f.name for f in schemas.TRANSACTIONS.fields]
    assert sorted(batch["TRANSACTION_ID"]) == list(range(len(batch)))
    ordered = batch.sort_values("TRANSACTION_ID")
    assert ordered["TX_DATETIME"].is_monotonic_increasing
    assert set(batch["TX_FRAUD_SCENARIO"]) <= {0, 1, 2, 3}
    assert ((batch["TX_FRAUD"] == 1) == (batch["TX_FRAUD_SCENARIO"] > 0)).all()
    assert (batch["date"] == batch["TX_DATETIME"].dt.date).all()
    again = simulation.simulated_daily_batch(spark, sf0001)
    assert again.exceptAll(spark.createDataFrame(batch, schemas.TRANSACTIONS)).count() == 0
