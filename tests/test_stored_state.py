"""State that jobs keep: marks read from folder names, snapshots of counters, sinks without messages."""

import datetime as dt

import pyarrow.parquet as pq
from txrisk.plans import screening
from txrisk.sources import storage


def test_the_mark_opens_no_older_date(spark, tmp_path):
    path, declared = str(tmp_path / "table"), "TRANSACTION_ID long, date date"
    days = [dt.date(2025, 4, day) for day in (1, 2, 3)]
    storage.partition_overwrite(spark.createDataFrame([(1, days[1])], declared), path)
    # Made-up damage: any read of the older date would fail.
    (tmp_path / "table" / "date=2025-04-01").mkdir()
    (tmp_path / "table" / "date=2025-04-01" / "part-0.parquet").write_bytes(b"no parquet")
    (tmp_path / "table" / "date=2025-04-03").mkdir()
    schema = spark.createDataFrame([], declared).schema
    assert storage.high_water_mark(spark, path, schema) == days[1]
    assert storage.high_water_mark(spark, str(tmp_path / "none"), schema, days[0]) == days[0]
    spark.createDataFrame([(1, days[2])], declared).write.parquet(str(tmp_path / "plain"))
    assert storage.high_water_mark(spark, str(tmp_path / "plain"), schema) == days[2]


def test_the_fitted_scale_is_kept(spark, sf0001, tmp_path):
    scaled = screening.standard_scale(spark, sf0001, str(tmp_path / "scaler")).limit(20).collect()
    scale = sorted(spark.read.parquet(str(tmp_path / "scaler")).collect())
    raw = {row[0]: row["features"] for row in screening.assemble_features(spark, sf0001).collect()}
    for number, values in scaled:
        assert all(abs(z * sd + mean - x) < 1e-6 * max(1, abs(x)) for z, x, (_, mean, sd) in zip(values, raw[number], scale))
