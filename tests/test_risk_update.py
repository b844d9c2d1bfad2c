"""Late rows renew the features they change; compromised cards point to the terminals they share."""

import datetime as dt
import random
import shutil
from fractions import Fraction
from math import comb

import pytest
from txrisk.operators.purchase_points import common_purchase_points, upper_tail
from txrisk.plans import ingest


def test_upper_tail_equals_exact_fractions():
    for total, marked, drawn in [(30, 7, 12), (50, 50, 9), (40, 5, 40), (200, 60, 90)]:
        for least in range(0, min(marked, drawn) + 1):
            ways = sum(comb(marked, i) * comb(total - marked, drawn - i) for i in range(least, min(marked, drawn) + 1))
            assert upper_tail(total, marked, drawn, least) == pytest.approx(float(Fraction(ways, comb(total, drawn))))


def test_purchase_points_equal_plain_python(spark):
    rng = random.Random(7)
    rows = [(i, dt.date(2025, 4, rng.randint(1, 9)), rng.randint(1, 40), rng.choice([1, 1, 2, 3, 4, 5]),
             rng.choice([0] * 12 + [1, 3])) for i in range(300)]
    got = {row[0]: tuple(row)[1:] for row in common_purchase_points(spark.createDataFrame(
        rows + rows[:40], "TRANSACTION_ID long, date date, CUSTOMER_ID long, TERMINAL_ID long, TX_FRAUD_SCENARIO int")).collect()}
    since = {}
    for _, day, card, _, scenario in rows:
        if scenario == 3:
            since[card] = min(since.get(card, day), day)
    clean = {(card, terminal) for _, day, card, terminal, _ in rows if card not in since or day < since[card]}
    cards = {card for card, _ in clean}
    marked = cards & since.keys()
    for terminal in range(1, 6):
        here = {card for card, t in clean if t == terminal}
        if here & marked:
            tail = upper_tail(len(cards), len(marked), len(here), len(here & marked))
            assert got.pop(terminal) == pytest.approx(
                (len(here), len(here & marked), len(here) * len(marked) / len(cards), tail))
    assert not got
