"""Multiset comparison of a Spark result with rows of an expected-result SQL query."""

import math


def _plain(v):
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def _sort_key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.3e}")
    if isinstance(v, tuple):
        return (3, tuple(_sort_key(x) for x in v))
    return (4, str(v))


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and math.isnan(a):
            return isinstance(b, float) and math.isnan(b)
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def same_rows(got, expected):
    """True if the two row lists are equal as multisets, floats compared loosely."""
    g = sorted((_plain(tuple(r)) for r in got), key=lambda r: tuple(_sort_key(v) for v in r))
    e = sorted((_plain(tuple(r)) for r in expected), key=lambda r: tuple(_sort_key(v) for v in r))
    if len(g) != len(e):
        return False, f"{len(g)} rows vs {len(e)} expected"
    for a, b in zip(g, e):
        if not _close(a, b):
            return False, f"first difference: got {a}, expected {b}"
    return True, ""


def assert_same_rows(df, duck, sql):
    """``df`` equals the rows of ``sql`` as a multiset, column names in order."""
    rel = duck.execute(sql)
    names = [d[0] for d in rel.description]
    expected = rel.fetchall()
    assert df.columns == names, (df.columns, names)
    ok, why = same_rows(df.collect(), expected)
    assert ok, why
