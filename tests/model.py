"""A plain-Python model of what the jobs compute, for checking them on small tables.

Everything here works row by row on Python values read with pyarrow. It is
slow and simple on purpose: it restates each rule directly, with no Spark
and no shared code with the library.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq

UTC = dt.timezone.utc
EPOCH = dt.datetime(1970, 1, 1)
WS = " \t\n\r"
FIRST, LAST, AGE, CITY = "imię", "nazwisko", "wiek", "miasto zamieszkania"

_decoder = json.JSONDecoder(
    parse_int=lambda s: ("int", s),
    parse_float=lambda s: ("float", s),
    parse_constant=lambda s: ("const", s),
)


def load(folder: str, name: str) -> list[dict]:
    rows = pq.read_table(f"{folder}/{name}.parquet").to_pylist()
    for r in rows:
        for k, v in list(r.items()):
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                r[k] = v.astimezone(UTC).replace(tzinfo=None)
    return rows


def text_of(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def first_object(text: str | None):
    """The JSON object the text begins with (after white space), or None."""
    if text is None:
        return None
    i = 0
    while i < len(text) and text[i] in WS:
        i += 1
    try:
        obj, _ = _decoder.raw_decode(text, i)
    except (ValueError, RecursionError):
        return None
    return obj if isinstance(obj, dict) else None


def _as_text(v):
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, tuple):
        return v[1]
    return None


def _as_age(v):
    if isinstance(v, tuple) and v[0] == "int":
        n = int(v[1])
        if -(2**31) <= n < 2**31:
            return n
    return None


def parse_record(r: dict) -> dict:
    obj = first_object(text_of(r["value"]))
    o = obj or {}
    return {
        "partition": r["partition"],
        "offset": r["offset"],
        "ts": r["timestamp"],
        "first_name": _as_text(o.get(FIRST)),
        "last_name": _as_text(o.get(LAST)),
        "age": _as_age(o.get(AGE)),
        "city": _as_text(o.get(CITY)),
        "is_object": obj is not None,
    }


def events(folder: str) -> list[dict]:
    return [parse_record(r) for r in load(folder, "raw_messages")]


def floor_ts(ts: dt.datetime, seconds: int) -> dt.datetime:
    us = (ts - EPOCH) // dt.timedelta(microseconds=1)
    step = seconds * 1_000_000
    return EPOCH + dt.timedelta(microseconds=us - us % step)


def window_stats(evs: list[dict], seconds: int = 60) -> dict:
    groups = defaultdict(lambda: [0, 0, 0])
    for e in evs:
        g = groups[(floor_ts(e["ts"], seconds), e["city"])]
        g[2] += 1
        if e["age"] is not None:
            g[0] += e["age"]
            g[1] += 1
    return {k: (v[0] / v[1] if v[1] else None, v[2]) for k, v in groups.items()}


def parse_instant(text):
    if not isinstance(text, str):
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is None or "T" not in text:
        return None
    return t.astimezone(UTC).replace(tzinfo=None)


def decode_change(r: dict) -> dict:
    obj = first_object(text_of(r["value"]))
    o = obj or {}
    avg = o.get("avg_wiek")
    cnt = o.get("count")
    city = o.get(CITY)
    return {
        "partition": r["partition"],
        "offset": r["offset"],
        "timestamp": r["timestamp"],
        "window_start": parse_instant(o.get("eventTime")),
        "avg_age": float(avg[1]) if isinstance(avg, tuple) and avg[0] in ("int", "float") else None,
        "event_count": int(cnt[1]) if isinstance(cnt, tuple) and cnt[0] == "int" else None,
        "city": city if isinstance(city, str) else None,
        "is_object": obj is not None,
        "value": r["value"],
    }


def changes(folder: str) -> list[dict]:
    return [decode_change(r) for r in load(folder, "stats_updates")]


def upsert(items: list[tuple]) -> dict:
    """items: (order, key, avg, count); per key and field the latest non-null wins."""
    table: dict = {}
    for _, key, avg, cnt in sorted(items, key=lambda x: x[0]):
        cur = table.setdefault(key, [None, None])
        if avg is not None:
            cur[0] = avg
        if cnt is not None:
            cur[1] = cnt
    return {k: tuple(v) for k, v in table.items()}


def snapshot_items(folder: str) -> list[tuple]:
    out = []
    for d in load(folder, "stats_snapshot"):
        ws = parse_instant(d["event_time"])
        if ws is None:
            continue
        out.append(((0, d["doc_id"], 0), (ws, d["miasto_zamieszkania"]), d["avg_wiek"], d["event_count"]))
    return out


def change_items(folder: str) -> list[tuple]:
    return [
        ((1, "", c["offset"]), (c["window_start"], c["city"]), c["avg_age"], c["event_count"])
        for c in changes(folder)
        if c["window_start"] is not None and c["city"] is not None
    ]


def scan_stats(folder: str) -> dict:
    return upsert(snapshot_items(folder))


def weighted(rows) -> tuple:
    """rows: (avg, count) -> (numerator, denominator)."""
    num = sum(a * c for a, c in rows if a is not None and c is not None)
    den = sum(c for _, c in rows if c is not None)
    return float(num), den


def ranked(totals: dict, k: int | None = None) -> list[tuple]:
    order = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
    if k is not None:
        order = order[:k]
    return [(i + 1, key, v) for i, (key, v) in enumerate(order)]


def fold(city: str) -> str:
    return unicodedata.normalize("NFC", city.strip()).lower()


def utc_day(ts: dt.datetime) -> dt.date:
    return ts.date()


def utc_hour(ts: dt.datetime) -> dt.datetime:
    return ts.replace(minute=0, second=0, microsecond=0)


def close(a, b, rel=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= rel * max(abs(a), abs(b))


def population_stddev(values: list[float]) -> tuple[float, float]:
    n = len(values)
    mean = sum(values) / n
    var = sum((v - mean) ** 2 for v in values) / n
    return mean, math.sqrt(var)


def counter(items) -> Counter:
    return Counter(items)
