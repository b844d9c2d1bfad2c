"""Closeness to fraud and bursts of requests, against plain Python."""

import datetime as dt
import json
import random

import numpy as np
import pytest
from txrisk.operators.network import network_risk
from txrisk.plans.training import materialize

START = dt.datetime(2025, 5, 1, 10)
HOUR = dt.timedelta(hours=1)


def exact_risks(payments):
    """{(kind, id): risk} from the equations of all nodes, solved at once."""
    nodes = sorted({("customer", p[1]) for p in payments} | {("terminal", p[2]) for p in payments})
    place = {node: i for i, node in enumerate(nodes)}
    matrix, own = np.eye(len(nodes)), np.zeros(len(nodes))
    for node, i in place.items():
        mine = [p for p in payments if p[1 if node[0] == "customer" else 2] == node[1]]
        own[i] = 0.15 * sum(p[3] for p in mine) / len(mine)
        for p in mine:
            matrix[i, place["terminal", p[2]] if node[0] == "customer" else place["customer", p[1]]] -= 0.85 / len(mine)
    return dict(zip(nodes, np.linalg.solve(matrix, own)))


@pytest.mark.parametrize("shape", ["mixed", "chain", "clean", "empty"])
def test_risks_solve_the_equations(spark, shape):
    rng = random.Random(1)
    payments = {
        # A busy terminal, several payments of one pair, and a part without any fraud.
        "mixed": [(i, rng.randint(1, 20), rng.choice([1, 1, 1, 2, 3, 4, 5]), int(rng.random() < 0.1)) for i in range(150)]
        + [(900, 50, 50, 0), (901, 51, 50, 0)],
        "chain": [(i, (i + 1) // 2, i // 2, int(i == 0)) for i in range(30)],
        "clean": [(1, 1, 1, 0), (2, 1, 2, 0)], "empty": []}[shape]
    tx = spark.createDataFrame(payments, "TRANSACTION_ID long, CUSTOMER_ID long, TERMINAL_ID long, TX_FRAUD int")
    got = {(r.kind, r.entity_id): r for r in network_risk(tx, lambda rows, name: materialize(spark, rows, name)).collect()}
    expected = exact_risks(payments) if payments else {}
    assert got.keys() == expected.keys()
    for node, value in expected.items():
        assert got[node].risk == pytest.approx(value, rel=1e-3, abs=1e-15)
    assert sum(r.transactions for r in got.values()) == 2 * len(payments)


def made_up_requests():
    """Rows of the request table: bursts, retries, equal times, window borders, and some that are invalid."""
    rng = random.Random(3)
    rows = []
    for i in range(160):
        at = START + rng.choice([dt.timedelta(minutes=rng.randint(0, 240)), HOUR, 2 * HOUR, dt.timedelta(seconds=rng.random())])
        body = {"CUSTOMER_ID": rng.randint(1, 6), "TERMINAL_ID": rng.choice([7, 7, 8, 9]),
                "TX_AMOUNT": rng.choice([1.1, 2.2, 0.3, 1e17]), "TX_TIME_SECONDS": i}
        if i % 20 == 0:
            del body["TX_AMOUNT"]
        rows.append((i, at, str(rng.randint(1, 90)), json.dumps(body)))
    return rows


def expected_figures(rows):
    valid = [(i, at, tid, json.loads(body)) for i, at, tid, body in rows if "TX_AMOUNT" in body]
    for i, at, _, body in valid:
        near = [r for r in valid if at - HOUR < r[1] <= at]
        card = [r for r in near if r[3]["CUSTOMER_ID"] == body["CUSTOMER_ID"]]
        yield i, (len({r[2] for r in card}), len({r[3]["TERMINAL_ID"] for r in card}),
                  sum(a for _, a in {(r[2], r[3]["TX_AMOUNT"]) for r in card}),
                  len({r[3]["CUSTOMER_ID"] for r in near if r[3]["TERMINAL_ID"] == body["TERMINAL_ID"]}))
