"""Comparison helpers: DuckDB views over the tables and order-free frame equality."""

from __future__ import annotations

import numpy as np
import pandas as pd

TABLES = ("raw_messages", "avro_messages", "station_readings", "stations", "measure_store")


def duck(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.copy()
    for c in pdf.columns:
        s = pdf[c]
        if pd.api.types.is_datetime64_any_dtype(s):
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            pdf[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and any(type(v).__name__ == "date" for v in s.head(20)):
            pdf[c] = pd.to_datetime(s).astype("datetime64[us]")
        elif s.dtype == object:
            pdf[c] = s.map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
        elif pd.api.types.is_float_dtype(s):
            pdf[c] = s.astype("float64").round(6)
        elif pd.api.types.is_integer_dtype(s) or pd.api.types.is_bool_dtype(s):
            pdf[c] = s.astype("float64")
    return pdf.sort_values(list(pdf.columns), na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    pd.testing.assert_frame_equal(_norm(actual), _norm(expected), check_dtype=False, atol=1e-5, rtol=1e-6)
