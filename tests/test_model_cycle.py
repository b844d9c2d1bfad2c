"""The weekly model cycle: stopped at any step, it is taken up again and adds one version."""

import pytest
from pyspark.sql import functions as F

from txrisk.operators import models
from txrisk.plans import cycle

STEPS = ["features", "validation", "training", "registration", "comparison", "promotion"]


class Stopped(Exception):
    pass


def versions(spark, store):
    return {row["version"]: row["stage"] for row in models.lasting_registry(spark, f"{store}/registry", None).where(
        F.col("model_name") == "card_fraud_model").collect()}


def test_a_stopped_cycle_is_taken_up_again(spark, sf001, tmp_path, monkeypatch):
    store, record = str(tmp_path / "store"), cycle.CycleLog.step

    def stopping_before_the_entry_of(name):
        def step(log, current, work):
            if current == name and name not in log.done:
                work()
                raise Stopped
            return record(log, current, work)
        return step

    for name in STEPS:
        # The work of the step is done, but the job stops before it is logged.
        monkeypatch.setattr(cycle.CycleLog, "step", stopping_before_the_entry_of(name))
        with pytest.raises(Stopped):
            cycle.weekly_model_cycle(spark, sf001, store, replicates=200)
    monkeypatch.setattr(cycle.CycleLog, "step", record)
    report = {row["version"]: row for row in cycle.weekly_model_cycle(spark, sf001, store, replicates=200).collect()}
    assert sorted(report) == list(range(1, 8)) and versions(spark, store) == {v: r["stage"] for v, r in report.items()}
    assert sorted(v for v, row in report.items() if row["f1_mean"] is not None) == [3, 7]
    assert list(versions(spark, store).values()).count("Production") == 1
    live = models.production(models.lasting_registry(spark, f"{store}/registry", None))
    assert live.version == (7 if report[7]["f1_mean"] > report[3]["f1_mean"] else 3)

    again = cycle.weekly_model_cycle(spark, sf001, store, replicates=200)
    assert {row["version"] for row in again.collect()} == set(range(1, 9))
