"""Keyed pseudo-random draws as column expressions.

Spark's ``rand``, ``sample`` and ``sampleBy`` depend on how rows fall into
partitions, so a rerun after a repartition (or a lost executor) can draw
differently. Every draw here is instead a pure function of a tag, a seed and
the row's keys: ``u(tag, k...) = (h + 0.5) / 2^32`` where ``h`` is the first
four bytes, big-endian, of the MD5 of ``"tag:seed:k1:k2..."`` with keys
written in decimal. The same keys give the same draw under any partitioning
and on any engine that has MD5.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_SEED = 42
TWO_POW_32 = 4294967296.0


def _as_col(key) -> Column:
    return key if isinstance(key, Column) else F.col(key)


def u(tag: str, *keys, seed: int = DEFAULT_SEED) -> Column:
    """Uniform draw on (0, 1) keyed by ``tag``, ``seed`` and the key columns."""
    text = F.concat_ws(
        ":", F.lit(tag), F.lit(str(seed)),
        *[_as_col(k).cast("string") for k in keys],
    )
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return (head + F.lit(0.5)) / F.lit(TWO_POW_32)


def normal(u1: Column, u2: Column, mean=0.0, std=1.0) -> Column:
    """Normal draw from two independent uniforms (Box-Muller)."""
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
    mean_c = mean if isinstance(mean, Column) else F.lit(mean)
    std_c = std if isinstance(std, Column) else F.lit(std)
    return mean_c + std_c * z


def poisson(rate: Column, uniform: Column) -> Column:
    """Poisson(rate) draw by inverse CDF: the smallest k whose CDF reaches u.

    Spark has no Poisson quantile, and a higher-order SQL loop over the terms
    is interpreted row by row; this is a vectorised (Arrow batch) pandas UDF
    running the same search over whole columns. Rates above 700 are refused,
    since exp(-rate) is no longer a normal double there. The function is local so
    that it is shipped to the workers by value.
    """
    def quantile(r: pd.Series, v: pd.Series) -> pd.Series:
        lam = np.clip(r.to_numpy(dtype=float, na_value=np.nan), 0.0, None)
        uu = v.to_numpy(dtype=float, na_value=np.nan)
        missing = np.isnan(lam) | np.isnan(uu)
        lam = np.where(missing, 0.0, lam)
        if np.max(lam, initial=0.0) > 700:
            raise ValueError("Poisson rates above 700 cannot be drawn exactly")
        pmf = np.exp(-lam)
        cdf = pmf.copy()
        count = np.zeros(len(lam), dtype=np.int64)
        active = (cdf < uu) & ~missing
        top = float(np.max(lam, initial=0.0))
        limit = int(top + 40 * np.sqrt(top) + 100)
        k = 0
        while active.any() and k < limit:
            count += active
            k += 1
            pmf = pmf * lam / k
            cdf = cdf + pmf
            active &= cdf < uu
        out = pd.Series(count, dtype="Int64")
        out[missing] = pd.NA
        return out

    udf = F.pandas_udf(quantile, T.LongType())
    return udf(rate.cast("double"), uniform.cast("double")).cast("int")


def round_cents(amount: Column) -> Column:
    """Round money to cents, half to even, as NumPy rounds doubles."""
    return F.rint(amount * F.lit(100.0)) / F.lit(100.0)
