"""Order-insensitive comparison of result rows, with a tolerance for doubles."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def assert_same_rows(got, expected) -> None:
    g, e = normalised(got), normalised(expected)
    in_g, in_e = set(g), set(e)
    missing = [r for r in e if r not in in_g][:5]
    extra = [r for r in g if r not in in_e][:5]
    assert g == e, f"{len(g)} rows vs {len(e)} expected; missing {missing}; unexpected {extra}"
