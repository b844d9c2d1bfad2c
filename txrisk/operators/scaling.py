"""Standardisation of features to mean 0 and sample deviation 1."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def standardise(x: Column, mean: float, std: float | None) -> Column:
    """(x - mean) / std, 0 for a constant feature, null where x is null."""
    if std is None or std == 0.0:
        return F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
    return (x.cast("double") - F.lit(mean)) / F.lit(std)


@dataclass(frozen=True)
class Scaler:
    """Fitted means and sample deviations, one per feature position."""

    means: tuple[float, ...]
    stds: tuple[float, ...]

    def columns(self, values: list[Column]) -> list[Column]:
        """Standardised versions of the given feature columns."""
        return [standardise(v, m, s) for v, m, s in zip(values, self.means, self.stds)]

    def transform_columns(self, df: DataFrame, names: list[str],
                          out: str = "scaledFeatures") -> DataFrame:
        """Add ``out``: an array of the standardised columns ``names``."""
        return df.withColumn(out, F.array(*self.columns([F.col(n) for n in names])))

    def transform_array(self, df: DataFrame, col: str = "features",
                        out: str = "scaledFeatures") -> DataFrame:
        """Add ``out``: the standardised array column ``col`` (null stays null)."""
        values = [F.col(col)[i] for i in range(len(self.means))]
        return df.withColumn(
            out, F.when(F.col(col).isNull(), F.lit(None)).otherwise(F.array(*self.columns(values))))


def _fit(df: DataFrame, values: list[Column]) -> Scaler:
    aggs = []
    for i, v in enumerate(values):
        aggs += [F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}")]
    row = df.agg(*aggs).first()
    n = len(values)
    means = tuple(row[f"m{i}"] if row[f"m{i}"] is not None else 0.0 for i in range(n))
    stds = tuple(row[f"s{i}"] if row[f"s{i}"] is not None else 0.0 for i in range(n))
    return Scaler(means, stds)


def fit_columns(df: DataFrame, names: list[str]) -> Scaler:
    """Fit per column over its non-null values, in one aggregation pass."""
    return _fit(df, [F.col(n).cast("double") for n in names])


def fit_array(df: DataFrame, col: str = "features", size: int = 7) -> Scaler:
    """Fit per array position over the rows whose array is not null."""
    kept = df.where(F.col(col).isNotNull())
    return _fit(kept, [F.col(col)[i] for i in range(size)])


def standard_scale(df: DataFrame, col: str = "features", size: int = 7,
                   out: str = "scaledFeatures") -> tuple[DataFrame, Scaler]:
    """Fit on the non-null arrays and scale them; returns rows and the scaler."""
    scaler = fit_array(df, col, size)
    kept = df.where(F.col(col).isNotNull())
    return scaler.transform_array(kept, col, out), scaler
