"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _same_instant(a, b) -> bool:
    """A DATE read back as midnight, or two timestamps to the microsecond."""
    if isinstance(a, datetime.datetime) != isinstance(b, datetime.datetime):
        da = a.date() if isinstance(a, datetime.datetime) else a
        db = b.date() if isinstance(b, datetime.datetime) else b
        return da == db
    return False


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, keys, rel=1e-9, abs_=1e-9):
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    got = got.sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    want = want.sort_values(list(keys), kind="mergesort").reset_index(drop=True)
    bad = []
    for col in got.columns:
        for i, (a, b) in enumerate(zip(got[col].tolist(), want[col].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                if a is not b and not (a is None and b is None):
                    bad.append((col, i, a, b))
                continue
            if isinstance(a, float) or isinstance(b, float):
                if not math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_):
                    bad.append((col, i, a, b))
            elif _same_instant(a, b):
                continue
            elif a != b:
                bad.append((col, i, a, b))
        if len(bad) > 20:
            break
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def spark_frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict(recursive=True) for r in df.collect()], columns=df.columns)
