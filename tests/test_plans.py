"""Physical plans: no Python row UDFs, no nested loops, pruned scans, shared shuffles."""

import datetime as dt

import pytest
from txrisk.operators.comparison import distribution_distances
from txrisk.operators.features import distinct_rows
from txrisk.plans import ingest, screening, simulation


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_radius_join_is_an_equi_join(spark, sf0001):
    text = plan(simulation.radius_join(spark, sf0001))
    assert "NestedLoop" not in text and "CartesianProduct" not in text


def test_lists_of_terminals_are_not_moved(spark, sf0001):
    above = plan(simulation.transactions_expand(spark, sf0001)).partition("MapInArrow")[0]
    assert "Exchange" not in above and "Join" not in above


def test_incremental_scan_pushes_the_mark(spark, sf0001):
    df = ingest.incremental_scan(spark, sf0001, dt.date(2025, 5, 9))
    text = df._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(date), GreaterThan(date,2025-05-09)]" in text


def test_feature_plan_has_no_python_and_prunes_columns(spark, sf0001):
    df = screening.feature_columns(spark, sf0001)
    text = plan(df)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "TX_DATETIME" not in text


def test_feature_branches_share_one_shuffle(spark, sf0001):
    df = screening.feature_columns(spark, sf0001)
    df.collect()
    assert "ReusedExchange" in plan(df)


@pytest.fixture
def large_lookups(spark):
    """Plans as for lookups that are too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_features_shuffle_no_rows_for_their_cards_figures(spark, sf0001, large_lookups):
    text = plan(screening.feature_columns(spark, sf0001))
    assert "coalesce(TERMINAL_ID" in text and "coalesce(CUSTOMER_ID" not in text


def test_ingest_drops_repeats_without_a_hash_table(spark, sf0001):
    assert "HashAggregate" not in plan(ingest.daily_ingest(spark, sf0001))


def test_distances_count_values_without_the_names_of_features(spark):
    values = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "feature string, value double")
    assert "keys=[feature" not in plan(distribution_distances(values, values, ["a", "b"]))


def test_repeats_are_dropped_alike_with_and_without_a_key(spark):
    day = dt.date(2025, 5, 1)
    rows = [(1, 7, day, 2.5), (1, 7, day, 2.5), (1, 7, None, 2.5), (1, 7, None, 2.5), (1, None, day, None),
            (1, None, day, None), (None, 7, day, float("nan")), (None, 7, day, float("nan")), (2, 7, day, 2.5)]
    df = spark.createDataFrame(rows, "TRANSACTION_ID long, CUSTOMER_ID long, date date, TX_AMOUNT double")
    found = [sorted(map(str, distinct_rows(df, key).collect())) for key in (None, "CUSTOMER_ID")]
    assert found[0] == found[1] and len(found[0]) == 5


def test_declared_types_are_enforced(spark, tmp_path_factory):
    from txrisk.sources.tables import SchemaMismatch, parquet_scan
    from txrisk import schemas
    path = str(tmp_path_factory.mktemp("typed") / "t.parquet")
    spark.createDataFrame([(1, 2)], "TRANSACTION_ID int, CUSTOMER_ID long").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        parquet_scan(spark, path, schemas.TRANSACTIONS)


def test_holdout_is_a_filter_not_a_join(spark, sf0001):
    from txrisk.plans import training
    optimized = training.holdout_except(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in optimized
