"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime
import math


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_key)


def assert_same_rows(actual, expected, label=""):
    a, e = normalized(actual), normalized(expected)
    assert len(a) == len(e), f"{label}: {len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"{label}: row width {len(x)} vs {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) or isinstance(v, float):
                assert u is not None and v is not None and math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-6), \
                    f"{label}: row {i} col {j}: {x} vs {y}"
            else:
                assert u == v, f"{label}: row {i} col {j}: {x} vs {y}"
