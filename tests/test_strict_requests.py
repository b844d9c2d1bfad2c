"""Request bodies, ID typing, sketches and the registry against known answers."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.functions.draws import poisson
from txrisk.operators import models
from txrisk.operators.features import distinct_terminals
from txrisk.operators.validation import bootstrap_f1
from txrisk.plans import training

# Made-up request bodies.
GOOD = json.dumps({"TX_AMOUNT": 5.5, "TX_TIME_SECONDS": 10, "TERMINAL_ID": 7, "CUSTOMER_ID": 8})


def test_small_counts_stay_close_among_many_cards(spark):
    rows = spark.range(600_000).select(F.expr("id div 6").alias("CUSTOMER_ID"), F.col("id").alias("TERMINAL_ID"))
    counts = distinct_terminals(rows, approx=True, name="n").agg(F.min("n"), F.max("n")).first()
    assert tuple(counts) == (6, 6)


def test_large_poisson_rates_are_refused(spark):
    with pytest.raises(Exception, match="Poisson rates above 700"):
        spark.range(1).select(poisson(F.lit(800.0), F.lit(0.5))).collect()


def test_bootstrap_without_rows_gives_zero(spark):
    assert {row["f1_a"] for row in bootstrap_f1(spark, [], ["a"], 200).collect()} == {0.0}


def test_registry_lasts_through_training_and_promotion(spark, sf0001, tmp_path):
    store = str(tmp_path)
    training.weekly_training(spark, sf0001, store=store)
    training.weekly_training(spark, sf0001, store=store)
    first = training.registry(spark, sf0001)
    newest = first.where("model_name = 'card_fraud_model'").agg(F.max("version")).first()[0] + 2
    for _ in range(2):
        stages = training.promote_model(spark, sf0001, 0.01, f"{store}/registry").collect()
        produced = [r["version"] for r in stages if (r["model_name"], r["stage"]) == ("card_fraud_model", "Production")]
        assert produced == [newest] and len(stages) == first.count() + 2
    registry = models.lasting_registry(spark, f"{store}/registry", first)
    loaded = models.load_model(spark, f"{store}/models", "card_fraud_model", stage="Production", registry=registry)
    assert loaded.version == newest and np.isfinite(loaded.coefficients).all()
