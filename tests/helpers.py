"""Comparison helpers for Spark results against reference SQL."""

from __future__ import annotations

import datetime
import math


def _plain(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, bool) or value is None:
        return value
    if isinstance(value, int):
        return value
    if hasattr(value, "as_integer_ratio") and not isinstance(value, float):
        return float(value)
    return value


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.3e}"))
        else:
            out.append((0, repr(v)))
    return out


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def rows_of_spark(df, columns) -> list[tuple]:
    return [tuple(_plain(r[c]) for c in columns) for r in df.select(*columns).collect()]


def assert_same_rows(spark_rows, other_rows, rel: float = 1e-9):
    """Multiset equality; floats compared with a relative tolerance."""
    a = sorted((tuple(_plain(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_plain(v) for v in r) for r in other_rows), key=_sort_key)
    assert len(a) == len(b), f"{len(a)} rows in Spark, {len(b)} in SQL"
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(p, q, rel) for p, q in zip(x, y)), f"Spark {x} != SQL {y}"


def compare_with_sql(df, con, sql: str, rel: float = 1e-9):
    columns = df.columns
    quoted = ", ".join('"' + c + '"' for c in columns)
    other = con.execute(f"SELECT {quoted} FROM ({sql}) q").fetchall()
    assert_same_rows(rows_of_spark(df, columns), other, rel)
