"""Hand-built inputs at the boundaries of each operator."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txrisk import schemas
from txrisk.operators import features as feat
from txrisk.operators import labels as L
from txrisk.operators import metrics as M
from txrisk.operators import scaling, spatial, splits
from txrisk.operators import validation as V
from txrisk.session import fresh_path
from txrisk.sources import storage

T0 = dt.datetime(2025, 5, 13)


def tx_rows(spark, rows):
    """rows: (id, customer, terminal, amount, day)."""
    data = [(i, T0 + dt.timedelta(days=d, seconds=100 + i), c, t, a, d * 86400 + 100 + i, d)
            for i, c, t, a, d in rows]
    return spark.createDataFrame(data, schemas.RAW_TRANSACTIONS)


def test_amount_rule_is_strict(spark):
    df = tx_rows(spark, [(1, 1, 1, 220.00, 0), (2, 1, 1, 220.01, 0), (3, 1, 1, None, 0)])
    got = {r[0]: r[1] for r in df.select("TRANSACTION_ID",
                                         feat.amount_rule(F.col("TX_AMOUNT"))).collect()}
    assert got == {1: 0, 2: 1, 3: 0}


def test_zero_mean_gives_null_ratio(spark):
    df = tx_rows(spark, [(1, 7, 1, 0.0, 0), (2, 7, 2, 0.0, 1), (3, 8, 2, 5.0, 0)])
    got = {r["TRANSACTION_ID"]: r["f_customer_amount_ratio"]
           for r in feat.amount_screen(df).collect()}
    assert got[1] is None and got[2] is None and got[3] == 1.0


def test_radius_join_edges(spark):
    customers = spark.createDataFrame(
        [(1, 1.0, 1.0), (2, 2.9, 50.0), (3, 90.0, 90.0), (4, None, None)],
        "CUSTOMER_ID long, x_customer_id double, y_customer_id double")
    terminals = spark.createDataFrame(
        [(10, 4.0, 1.0), (11, 3.1, 50.0), (12, 1.0, 3.99)],
        "TERMINAL_ID long, x_terminal_id double, y_terminal_id double")
    pairs = {(r[0], r[1]) for r in spatial.radius_join(customers, terminals).collect()}
    # (1,10) is exactly 3 apart: excluded. (2,11) straddles a cell edge: kept.
    assert pairs == {(2, 11), (1, 12)}
    lists = {r[0]: (list(r[1]), r[2]) for r in
             spatial.available_terminals(customers, spatial.radius_join(customers, terminals))
             .collect()}
    assert lists[3] == ([], 0) and lists[4] == ([], 0) and lists[1] == ([12], 1)
    gathered = spatial.available_terminals(customers, spatial.radius_join(customers, terminals, gathered=True)).collect()
    assert {r["CUSTOMER_ID"]: (r["available_terminals"], r["nb_terminals"]) for r in gathered} == lists
    assert len(gathered) == 4 and {r["CUSTOMER_ID"]: r["x_customer_id"] for r in gathered}[2] == 2.9


def test_radius_join_equals_cross_join(spark, sf001):
    from txrisk.sources.tables import read_table
    c = read_table(spark, sf001, "customer_profiles").distinct()
    t = read_table(spark, sf001, "terminal_profiles").distinct()
    grid = spatial.radius_join(c, t, 5.0)
    cross = c.crossJoin(t).select(
        "CUSTOMER_ID", "TERMINAL_ID",
        F.sqrt((F.col("x_customer_id") - F.col("x_terminal_id")) ** 2
               + (F.col("y_customer_id") - F.col("y_terminal_id")) ** 2).alias("distance")
    ).where(F.col("distance") < 5.0)
    assert grid.exceptAll(cross).count() == 0 and cross.exceptAll(grid).count() == 0


def test_terminal_window_bounds(spark):
    schedule = L.Schedule(terminal_days={5: [0]})
    df = tx_rows(spark, [(1, 1, 5, 1.0, 0), (2, 1, 5, 1.0, 27), (3, 1, 5, 1.0, 28),
                         (4, 1, 5, 1.0, -1), (5, 1, 6, 1.0, 3)])
    got = {r[0]: r[1] for r in df.select("TRANSACTION_ID", L.terminal_hits(schedule)).collect()}
    assert got == {1: 1, 2: 1, 3: 0, 4: 0, 5: 0}


def test_overlapping_compromises_do_not_duplicate(spark):
    schedule = L.Schedule(terminal_days={5: [0, 1]})
    df = tx_rows(spark, [(1, 1, 5, 1.0, 2)])
    out = df.select("TRANSACTION_ID", L.terminal_hits(schedule).alias("h")).collect()
    assert len(out) == 1 and out[0]["h"] == 2


def test_pools_pick_a_third(spark):
    schedule = L.Schedule(customer_days={1: [0], 2: [0]})
    rows = [(i, 1, 9, 10.0, 0) for i in range(1, 3)] + [(i, 2, 9, 10.0, 0) for i in range(10, 17)]
    df = tx_rows(spark, rows)
    thresholds = L.pool_thresholds(df, schedule)
    # One pool of 9 rows (both cards are compromised on day 0): 3 picks.
    picked = df.select(L.customer_picks(schedule, thresholds).alias("p")).where("p > 0").count()
    assert picked == 3
    small = tx_rows(spark, [(1, 1, 9, 10.0, 0), (2, 1, 9, 10.0, 0)])
    sch = L.Schedule(customer_days={1: [0]})
    assert L.pool_thresholds(small, sch) == {}


def test_row_picked_twice_is_inflated_twice(spark):
    df = spark.createDataFrame([(12.34, 2), (12.34, 1), (None, 1)], "a double, h int")
    got = [r[0] for r in df.select(L.inflate(F.col("a"), F.col("h"))).collect()]
    assert got == [12.34 * 5 * 5, 12.34 * 5, None]


def test_batch_of_day_zero_fires_only_amount_rule(spark):
    df = tx_rows(spark, [(1, 1, 1, 500.0, 0), (2, 2, 2, 10.0, 0)])
    ids_t = spark.createDataFrame([(1,), (2,)], "TERMINAL_ID long")
    ids_c = spark.createDataFrame([(1,), (2,)], "CUSTOMER_ID long")
    out = {r["TRANSACTION_ID"]: r["TX_FRAUD_SCENARIO"]
           for r in L.label_transactions(df, ids_t, ids_c).collect()}
    assert out == {1: 1, 2: 0}


def test_all_scenarios_label_three_count_one(spark):
    df = tx_rows(spark, [(i, 1, 1, 300.0, 0) for i in range(1, 7)] + [(9, 1, 1, 1.0, 1)])
    ids_t = spark.createDataFrame([(1,)], "TERMINAL_ID long")
    ids_c = spark.createDataFrame([(1,)], "CUSTOMER_ID long")
    labelled = L.label_transactions(df, ids_t, ids_c)
    flags = L.label_flags(df, ids_t, ids_c)
    picked = flags.where("picks > 0").select("TRANSACTION_ID").collect()
    assert len(picked) == 2
    scen = {r[0]: r[1] for r in labelled.select("TRANSACTION_ID", "TX_FRAUD_SCENARIO").collect()}
    assert all(scen[r[0]] == 3 for r in picked)
    counts = {r[0]: r[1] for r in L.scenario_counts(flags).collect()}
    assert counts == {1: 6, 2: 1, 3: 0}


def test_second_write_keeps_other_dates(spark):
    path = fresh_path(spark, "dates")
    rows = [(1, dt.date(2025, 5, 1)), (2, dt.date(2025, 5, 2)), (3, dt.date(2025, 5, 2))]
    storage.partition_overwrite(spark.createDataFrame(rows, "TRANSACTION_ID long, date date"), path)
    storage.partition_overwrite(
        spark.createDataFrame([(9, dt.date(2025, 5, 2))], "TRANSACTION_ID long, date date"), path)
    got = sorted((r[0], r[1]) for r in spark.read.parquet(path).collect())
    assert got == [(1, dt.date(2025, 5, 1)), (9, dt.date(2025, 5, 2))]


def test_high_water_mark_of_missing_table(spark):
    path = fresh_path(spark, "missing")
    assert storage.high_water_mark(spark, path, schemas.TRANSACTIONS, dt.date(2000, 1, 1)) \
        == dt.date(2000, 1, 1)


def test_constant_feature_scales_to_zero(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([3.0, 5.0],), (None,)], "features array<double>")
    scaled, scaler = scaling.standard_scale(df, size=2)
    values = sorted(tuple(r[0]) for r in scaled.select("scaledFeatures").collect())
    assert scaler.stds[1] == 0.0 and all(v[1] == 0.0 for v in values)
    assert values[0][0] == pytest.approx(-0.7071067811865476)


def test_except_keeps_one_copy(spark):
    rows = [(1, "a"), (1, "a"), (2, "b")]
    df = spark.createDataFrame(rows, "TRANSACTION_ID long, v string")
    out = splits.holdout_except(df, df.where("TRANSACTION_ID = 2"))
    assert out.collect() == [(1, "a")]


def test_no_predicted_positives_gives_zero_f1(spark):
    df = spark.createDataFrame([(1, 0.0), (0, 0.0)], "TX_FRAUD int, prediction double")
    rows = {r["label"]: r for r in M.class_metrics(df).collect()}
    assert rows[1]["precision"] == 0.0 and rows[1]["fbeta"] == 0.0
    reps = V.bootstrap_f1(spark, V.prediction_cells(df, "TX_FRAUD", ["prediction"]), ["m"], 50)
    assert reps.agg(F.max("f1_m")).first()[0] == 0.0


def test_t_test_p_value(spark):
    one = spark.range(1).select(*[F.lit(v).alias(n) for n, v in
                                  [("ma", -2.0), ("mb", 0.0), ("va", 3.0), ("vb", 3.0), ("b", 6)]])
    test = V.t_test_columns(F.col("ma"), F.col("mb"), F.col("va"), F.col("vb"), F.col("b"))
    row = one.select(test["t"].alias("t"), test["df"].alias("df"), test["p_value"].alias("p")).first()
    assert row["t"] == pytest.approx(-2.0) and row["df"] == 10
    assert row["p"] == pytest.approx(0.036694, abs=1e-6)


def test_identical_models_do_not_promote(spark):
    reps = spark.createDataFrame([(i, 0.5, 0.5) for i in range(10)],
                                 "replicate int, f1_champion double, f1_challenger double")
    row = V.compare_models(reps).first()
    assert row["p_value"] == 1.0


def test_no_rate_or_no_terminals_gives_no_rows(spark):
    from txrisk.operators import synth
    profiles = spark.createDataFrame(
        [(1, 50.0, 25.0, 0.0, [7], 1), (2, 50.0, 25.0, 3.0, [], 0)],
        "CUSTOMER_ID long, mean_amount double, std_amount double, mean_nb_tx_per_day double, "
        "available_terminals array<bigint>, nb_terminals int")
    assert synth.expand_transactions(profiles, 30).count() == 0


def test_pool_of_seven_picks_two(spark):
    schedule = L.Schedule(customer_days={1: [0]})
    df = tx_rows(spark, [(i, 1, 9, 10.0, 0) for i in range(1, 8)])
    thresholds = L.pool_thresholds(df, schedule)
    picks = df.select(L.customer_picks(schedule, thresholds).alias("p")).where("p > 0").count()
    assert picks == 2


def test_second_snapshot_replaces_the_first(spark):
    path = fresh_path(spark, "snapshot")
    storage.snapshot_write(spark.createDataFrame([(1,), (2,)], "CUSTOMER_ID long"), path)
    storage.snapshot_write(spark.createDataFrame([(3,)], "CUSTOMER_ID long"), path)
    assert [r[0] for r in spark.read.parquet(path).collect()] == [3]
