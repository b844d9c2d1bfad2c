import datetime as dt
import importlib

import duckdb
import numpy as np
import pandas as pd

TABLES = ["customer_profiles", "terminal_profiles", "transactions", "new_transactions",
          "feature_messages", "api_requests", "model_registry"]
PLAN_MODULES = ["ingest", "screening", "serving", "simulation", "streams", "training", "risk", "cycle"]


def job(name):
    for mod in PLAN_MODULES:
        module = importlib.import_module(f"txrisk.plans.{mod}")
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _cell(v):
    if isinstance(v, np.ndarray):
        # Masked arrays (lists with nulls) give None for masked elements.
        v = v.tolist()
    if v is pd.NA:
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_cell(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if df[c].dtype == object and df[c].map(lambda v: isinstance(v, dt.date)).any():
            df[c] = pd.to_datetime(df[c])
        if df[c].dtype == object:
            df[c] = df[c].map(_cell)
    return df.sort_values(list(df.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


def _close(x, y, rtol):
    if isinstance(x, tuple) or isinstance(y, tuple):
        if not (isinstance(x, tuple) and isinstance(y, tuple)) or len(x) != len(y):
            return False
        return all(_close(u, v, rtol) for u, v in zip(x, y))
    if x is None or y is None or (isinstance(x, float) and np.isnan(x)) or \
            (isinstance(y, float) and np.isnan(y)):
        return (x is None or (isinstance(x, float) and np.isnan(x))) and \
            (y is None or (isinstance(y, float) and np.isnan(y)))
    if isinstance(x, (float, int)) and isinstance(y, (float, int)):
        return bool(np.isclose(float(x), float(y), rtol=rtol, atol=1e-9))
    return str(x) == str(y)


def _key(df):
    """Sort rows by their non-float columns, which identify them."""
    keys = [c for c in df.columns if not pd.api.types.is_float_dtype(df[c])
            and not df[c].map(lambda v: isinstance(v, tuple)).any()]
    return keys or list(df.columns)


def assert_same(got: pd.DataFrame, exp: pd.DataFrame, rtol=1e-9):
    got, exp = normalise(got), normalise(exp[list(got.columns)])
    keys = _key(got)
    got = got.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    exp = exp.sort_values(keys, key=lambda s: s.astype(str)).reset_index(drop=True)
    assert len(got) == len(exp)
    for c in got.columns:
        a, b = got[c], exp[c]
        if a.map(lambda v: isinstance(v, tuple)).any() or b.map(lambda v: isinstance(v, tuple)).any():
            bad = [i for i, (x, y) in enumerate(zip(a, b)) if not _close(x, y, rtol)]
            assert not bad, (c, [(a[i], b[i]) for i in bad[:2]])
            continue
        if pd.api.types.is_datetime64_any_dtype(a) or pd.api.types.is_datetime64_any_dtype(b):
            a, b = pd.to_datetime(a), pd.to_datetime(b)
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            assert np.allclose(a.astype(float), b.astype(float), rtol=rtol, atol=1e-9,
                               equal_nan=True), c
        else:
            assert [str(x) for x in a] == [str(x) for x in b], c
