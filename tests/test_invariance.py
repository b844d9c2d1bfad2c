"""Results do not depend on how the input is partitioned."""

from txrisk.operators import labels as L
from txrisk.operators import splits
from txrisk.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_labels_survive_repartitioning(spark, sf0001):
    batch = read_table(spark, sf0001, "new_transactions")
    terminals = read_table(spark, sf0001, "terminal_profiles", ["TERMINAL_ID"])
    customers = read_table(spark, sf0001, "customer_profiles", ["CUSTOMER_ID"])
    base = _rows(L.label_transactions(batch, terminals, customers))
    for n in (3, 11):
        again = L.label_transactions(batch.repartition(n), terminals.repartition(n),
                                     customers.repartition(n))
        assert _rows(again) == base


def test_exact_split_survives_repartitioning(spark, sf0001):
    tx = read_table(spark, sf0001, "transactions", ["TRANSACTION_ID", "TX_FRAUD"]).distinct()
    base = _rows(splits.stratified_split_exact(tx, "TX_FRAUD"))
    assert _rows(splits.stratified_split_exact(tx.repartition(7), "TX_FRAUD")) == base
