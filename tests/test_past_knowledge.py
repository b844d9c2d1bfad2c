"""Past-risk features, cuts of scores, walk-forward fits, feature ranking and drift against plain Python."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from txrisk.operators.comparison import distribution_distances, ranked_features, value_rows
from txrisk.operators.training import fit_growing
from txrisk.operators.walk_forward import weekly_report

FIRST = dt.date(2025, 4, 1)
TX = "TRANSACTION_ID long, date date, CUSTOMER_ID long, TERMINAL_ID long, TX_AMOUNT double, TX_FRAUD int"


@pytest.fixture(scope="module")
def payments():
    rng = random.Random(2)
    rows = [(i, FIRST + dt.timedelta(days=rng.choice([0, 1, 2, 9, 14, 15, 28, 29, 40])), rng.randint(1, 9),
             rng.choice([5, 5, 5, 6, 7, 8]), rng.choice([None, 0.0, 2.5, 40.0]), int(rng.random() < 0.2)) for i in range(400)]
    return rows + [(900, FIRST, 50, 5, 0.0, 0), (901, FIRST + dt.timedelta(days=14), 50, 99, 3.0, 1),
                   (902, FIRST + dt.timedelta(days=29), 50, 99, 3.0, 0)]


def scored_rows():
    rng = random.Random(6)
    rows = [(v, round(rng.random() ** 2, 2), int(rng.random() < 0.3)) for v in (1, 2) for _ in range(300)]
    # Version 3 has no frauds, version 4 one score for all rows, and a row without a score counts nowhere.
    return rows + [(3, 0.2, 0), (3, 0.7, 0), (4, 0.5, 1), (4, 0.5, 0), (4, 0.5, 0), (4, None, 1)]


def weekly_rows():
    rng = np.random.default_rng(5)
    x = np.column_stack([rng.normal(size=900) * 50 + 20, rng.normal(size=900), np.full(900, 3.0)])
    chance = 1 / (1 + np.exp(-(x[:, 0] / 40 - x[:, 1] - 1.5)))
    return [(int(w), int(y), *map(float, v)) for w, y, v in zip(rng.integers(0, 4, 900), rng.random(900) < chance, x)]


def own_fit(rows):
    """Newton steps on one training set, without the constant input."""
    data = np.array(rows)
    x, y = np.column_stack([data[:, 2:4], np.ones(len(data))]), data[:, 1]
    point = np.zeros(3)
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ point))
        point -= np.linalg.solve((x.T * (chance * (1 - chance))) @ x, x.T @ (chance - y))
    return point


def test_fits_on_growing_parts_equal_fits_of_their_own(spark):
    rows = weekly_rows()
    table = spark.createDataFrame(rows, "fold int, TX_FRAUD int, a double, b double, c double").repartition(5)
    found = fit_growing(table, ["a", "b", "c"], [1, 2, 3])
    report = {row["test_from"]: row for row in weekly_report(table, ["a", "b", "c"], FIRST).collect()}
    assert sorted(report) == [FIRST + dt.timedelta(days=7 * k) for k in (1, 2, 3)]
    for k, (weights, intercept) in found.items():
        a, b, constant = own_fit([r for r in rows if r[0] < k])
        assert (weights[0], weights[1], intercept + 3 * weights[2]) == pytest.approx((a, b, constant), rel=1e-4)
        tested = [(y, constant + a * u + b * v > 0) for w, y, u, v, _ in rows if w == k]
        row = report[FIRST + dt.timedelta(days=7 * k)]
        assert (row["train_rows"], row["test_rows"]) == (sum(r[0] < k for r in rows), len(tested))
        assert row["precision"] == pytest.approx(np.mean([y for y, hit in tested if hit]))
        assert row["recall"] == pytest.approx(np.mean([hit for y, hit in tested if y]))


def test_fits_only_read_rows_that_unfinished_ones_learn_from(spark):
    rng = random.Random(4)
    # The first fold can be separated and takes many steps; the second one cannot.
    rows = [(0, a, int(a > 0.5)) for a in (rng.random() for _ in range(200))]
    rows += [(1, rng.random(), rng.randint(0, 1)) for _ in range(200)]
    reads = [spark.sparkContext.accumulator(0) for _ in range(2)]

    @F.udf("double")
    def counted(fold, a):
        reads[fold].add(1)
        return a

    fit_growing(spark.createDataFrame(rows, "fold int, a double, TX_FRAUD int").withColumn("a", counted("fold", "a")), ["a"], [1, 2])
    assert reads[1].value < reads[0].value / 2


def test_fits_without_an_optimum_end(spark):
    # Weeks 0 and 1 hold one class only, and in week 2 the amount tells the classes apart.
    rows = [(w, int(w == 2 and i > 4), float(i)) for w in range(4) for i in range(10)]
    table = spark.createDataFrame(rows, "fold int, TX_FRAUD int, a double")
    report = {row["test_from"]: row for row in weekly_report(table, ["a"], FIRST).collect()}
    assert len(report) == 3 and report[FIRST + dt.timedelta(days=7)]["areaUnderROC"] is None
    assert weekly_report(table.where("fold = 0"), ["a"], FIRST).count() == 0


def test_feature_ranking_equals_plain_python(spark):
    rng = random.Random(9)
    rows = []
    for _ in range(200):
        y, a = int(rng.random() < 0.3), rng.randint(0, 9) / 2
        rows.append((y, a - 2 * y, rng.choice([None, a]), 4.0, None, 1.0 if y else None))
    names = ["low", "gaps", "same", "none", "frauds_only"]
    table = spark.createDataFrame(rows, "TX_FRAUD int, low double, gaps double, same double, none double, frauds_only double")
    got = {row["feature"]: row for row in ranked_features(table, names).collect()}
    for i, name in enumerate(names, 1):
        values = [(r[0], r[i]) for r in rows if r[i] is not None]
        frauds, others = ([v for y, v in values if y == label] for label in (1, 0))
        wins = sum((a > b) + (a == b) / 2 for a in frauds for b in others)
        area = wins / len(frauds) / len(others) if frauds and others else None
        assert got[name]["non_null"] == len(values) and got[name]["areaUnderROC"] == pytest.approx(area)
    assert [got[n]["rank"] for n in names] == [1, 2, 3, 5, 4]
    both = np.array([(r[1], r[2]) for r in rows if r[2] is not None])
    assert got["low"]["correlated_feature"] == "gaps" and got["gaps"]["correlated_feature"] == "low"
    assert got["low"]["correlation"] == pytest.approx(np.corrcoef(both.T)[0, 1])
    assert got["same"]["correlated_feature"] is None and got["none"]["correlation"] is None


def test_distances_equal_a_sorted_comparison(spark):
    rng = random.Random(3)
    stored = [(rng.gauss(0, 1), rng.choice([1.0, None]), 1.0) for _ in range(300)]
    live = [(rng.gauss(0.5, 2), 5.0, None) for _ in range(70)]
    names, schema = ["shifted", "apart", "missing"], "shifted double, apart double, missing double"

    def compared(live_rows):
        sides = (value_rows(spark.createDataFrame(rows, schema), names) for rows in (stored, live_rows))
        return {row["feature"]: row for row in distribution_distances(*sides, names).collect()}

    got, repeated = compared(live), compared(live * 3)
    a, b = ([round(row[0], 6) for row in rows] for rows in (stored, live))
    largest = max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)
    assert got["shifted"]["distance"] == pytest.approx(largest) and got["apart"]["distance"] == 1
    assert got["missing"]["distance"] is None and got["missing"]["live_values"] == 0
    assert {n: row["distance"] for n, row in repeated.items()} == {n: row["distance"] for n, row in got.items()}
