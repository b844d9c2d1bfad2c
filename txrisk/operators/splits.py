"""Train/test splits and samples that give the same rows under any partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.draws import DEFAULT_SEED, u
from txrisk.functions.selection import at_or_below, join_null_safe, kth_smallest

TRAIN_SHARE = 0.7


def split_draw(seed: int = DEFAULT_SEED) -> Column:
    return u("split", "TRANSACTION_ID", seed=seed)


def in_train(share: float = TRAIN_SHARE, seed: int = DEFAULT_SEED) -> Column:
    """True for the rows of the training part: u('split', id) < share."""
    return split_draw(seed) < F.lit(share)


def stratified_sample(df: DataFrame, label: str, fractions: dict[int, float],
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep each row with its class's probability (the semantics of ``sampleBy``)."""
    fraction = F.lit(0.0)
    for value, frac in sorted(fractions.items()):
        fraction = F.when(F.col(label) == F.lit(value), F.lit(frac)).otherwise(fraction)
    return df.where(u("sample", "TRANSACTION_ID", seed=seed) < fraction)


def holdout_except(df: DataFrame, train: DataFrame) -> DataFrame:
    """Every distinct row of ``df`` not in ``train`` (EXCEPT DISTINCT).

    When ``train`` is a filter of ``df`` the optimizer rewrites the set
    difference as the complementary filter plus a distinct: no join.
    """
    return df.subtract(train)


def stratified_split_exact(df: DataFrame, label: str, test: float = 0.3,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split``: within each class the ceil(test * n) rows with the lowest
    u('split', id) are 'test', the rest 'train'; ties go to the lower ID."""
    keyed = df.withColumn("_u", split_draw(seed))
    thresholds = kth_smallest(keyed, [label], "_u", "TRANSACTION_ID",
                              lambda n: F.ceil(n * F.lit(test)))
    joined = join_null_safe(keyed, F.broadcast(thresholds.select(label, "thr_order", "thr_tie")),
                            [label], "left")
    is_test = at_or_below(F.col("_u"), F.col("TRANSACTION_ID"),
                          F.col("thr_order"), F.col("thr_tie"))
    return joined.withColumn("split", F.when(is_test, "test").otherwise("train")).drop(
        "_u", "thr_order", "thr_tie")


def bernoulli_sample(df: DataFrame, expected_rows: int, seed: int = DEFAULT_SEED,
                     n: int | None = None) -> DataFrame:
    """Keep each row with probability ``expected_rows / n`` (``sample`` semantics)."""
    n = df.count() if n is None else n
    if n == 0:
        return df
    return df.where(u("publish", "TRANSACTION_ID", seed=seed) < F.lit(expected_rows / n))


def last_dates(df: DataFrame, days: int = 3, column: str = "date") -> DataFrame:
    """Rows dated within the last ``days`` calendar days of the table's latest date."""
    top = df.agg(F.max(column).alias("m")).first()["m"]
    if top is None:
        return df.limit(0)
    return df.where(F.col(column) > F.lit(top - dt.timedelta(days=days)))
