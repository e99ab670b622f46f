"""Comparing job output with expected rows."""

from __future__ import annotations

import math


def _same(a, b, rel: float = 1e-9) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_keyed_equal(actual: list[tuple], expected: list[tuple], key_len: int, rel: float = 1e-9) -> None:
    """Rows match as sets keyed by their first ``key_len`` values; floats compare with tolerance."""
    a = {r[:key_len]: r for r in actual}
    e = {r[:key_len]: r for r in expected}
    assert len(a) == len(actual), "duplicate keys in job output"
    missing = [k for k in e if k not in a]
    extra = [k for k in a if k not in e]
    assert not missing and not extra, f"missing {missing[:5]} ({len(missing)}), extra {extra[:5]} ({len(extra)})"
    bad = [(a[k], e[k]) for k in e if len(a[k]) != len(e[k]) or not all(_same(x, y, rel) for x, y in zip(a[k], e[k]))]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"


def assert_rows_equal(actual: list[tuple], expected: list[tuple], rel: float = 1e-9) -> None:
    """Rows match in order; floats compare with tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}: {actual[:3]} vs {expected[:3]}"
    for x, y in zip(actual, expected):
        assert len(x) == len(y) and all(_same(p, q, rel) for p, q in zip(x, y)), f"{x} != {y}"
