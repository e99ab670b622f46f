"""Changelog and stored-collection jobs against the plain-Python model."""

from __future__ import annotations

import functools
from collections import Counter, defaultdict

import pytest

from minutely.plans import jobs
from tests import model as M
from tests.compare import assert_keyed_equal, assert_rows_equal, rows_of

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@functools.lru_cache(maxsize=None)
def chg(folder: str):
    return M.changes(folder)


@functools.lru_cache(maxsize=None)
def docs(folder: str):
    return M.load(folder, "stats_snapshot")


def _table(d: dict) -> list[tuple]:
    return [(k[0], k[1], v[0], v[1]) for k, v in d.items()]


def test_changelog_decode_stream(spark, folder):
    exp = [(c["partition"], c["offset"], c["window_start"], c["avg_age"], c["event_count"], c["city"]) for c in chg(folder)]
    assert_keyed_equal(rows_of(jobs.changelog_decode_stream(spark, folder)), exp, 2)


def _reason(c):
    if not c["is_object"]:
        return "unparsable"
    if c["window_start"] is None:
        return "no_window"
    if c["city"] is None:
        return "no_city"
    return None


def test_reject_keyless_updates(spark, folder):
    exp = [(c["partition"], c["offset"], _reason(c), M.text_of(c["value"])) for c in chg(folder) if _reason(c)]
    assert_keyed_equal(rows_of(jobs.reject_keyless_updates(spark, folder)), exp, 2)


def test_keyed_upsert(spark, folder):
    exp = _table(M.upsert(M.change_items(folder)))
    assert_keyed_equal(rows_of(jobs.keyed_upsert(spark, folder)), exp, 2)


def test_changelog_upsert_receiver(spark, folder):
    exp = _table(M.upsert(M.snapshot_items(folder) + M.change_items(folder)))
    assert_keyed_equal(rows_of(jobs.changelog_upsert_receiver(spark, folder)), exp, 2)


def test_upsert_change_summary(spark, folder):
    before = M.scan_stats(folder)
    after = M.upsert(M.snapshot_items(folder) + M.change_items(folder))
    touched = {i[1] for i in M.change_items(folder)}
    exp = []
    for k in touched:
        b = before.get(k)
        a = after[k]
        if b is None:
            action = "insert"
        elif b[1] != a[1] or b[0] != a[0]:
            action = "update"
        else:
            action = "unchanged"
        exp.append((k[0], k[1], action, b[1] if b else None, a[1], b[0] if b else None, a[0]))
    assert_keyed_equal(rows_of(jobs.upsert_change_summary(spark, folder)), exp, 2)


def test_changelog_version_history(spark, folder):
    g = defaultdict(list)
    for c in chg(folder):
        if c["window_start"] is not None and c["city"] is not None:
            g[(c["window_start"], c["city"])].append(c)
    exp = []
    for k, cs in g.items():
        last = max(cs, key=lambda c: (c["offset"], c["partition"]))
        counts = [c["event_count"] for c in cs if c["event_count"] is not None]
        exp.append((k[0], k[1], len(cs), min(c["timestamp"] for c in cs), max(c["timestamp"] for c in cs),
                    max(c["offset"] for c in cs), last["event_count"], last["avg_age"], max(counts) if counts else None))
    assert_keyed_equal(rows_of(jobs.changelog_version_history(spark, folder)), exp, 2)


def test_changelog_regressions(spark, folder):
    g = defaultdict(list)
    for c in chg(folder):
        if c["window_start"] is not None and c["city"] is not None and c["event_count"] is not None:
            g[(c["window_start"], c["city"])].append(c)
    exp = []
    for k, cs in g.items():
        cs.sort(key=lambda c: (c["partition"], c["offset"]))
        for prev, cur in zip(cs, cs[1:]):
            if cur["event_count"] < prev["event_count"]:
                exp.append((cur["partition"], cur["offset"], k[0], k[1], cur["event_count"], prev["event_count"]))
    assert_keyed_equal(rows_of(jobs.changelog_regressions(spark, folder)), exp, 2)


def test_snapshot_time_normalize(spark, folder):
    exp = []
    for d in docs(folder):
        ws = M.parse_instant(d["event_time"])
        off = None
        if ws is not None:
            off = 0 if d["event_time"].endswith("Z") else (
                (1 if d["event_time"][-6] == "+" else -1) * (int(d["event_time"][-5:-3]) * 60 + int(d["event_time"][-2:]))
            )
        exp.append((d["doc_id"], ws, off, d["avg_wiek"], d["event_count"], d["miasto_zamieszkania"]))
    assert_keyed_equal(rows_of(jobs.snapshot_time_normalize(spark, folder)), exp, 1)


def test_scan_stats_table(spark, folder):
    assert_keyed_equal(rows_of(jobs.scan_stats_table(spark, folder)), _table(M.scan_stats(folder)), 2)


def test_snapshot_duplicate_keys(spark, folder):
    g = defaultdict(list)
    for d in docs(folder):
        ws = M.parse_instant(d["event_time"])
        if ws is not None:
            g[(ws, d["miasto_zamieszkania"])].append(d)
    exp = []
    for k, ds in g.items():
        if len(ds) >= 2:
            counts = [d["event_count"] for d in ds if d["event_count"] is not None]
            exp.append((k[0], k[1], len(ds), sorted(d["doc_id"] for d in ds), sum(counts) if counts else None))
    got = [tuple(list(r[:3]) + [list(r[3]), r[4]]) for r in rows_of(jobs.snapshot_duplicate_keys(spark, folder))]
    assert_keyed_equal(got, exp, 2)


def _answer(num, den):
    return None if not den else num / den


def test_service_answers(spark, folder):
    rows = [(d["avg_wiek"], d["event_count"]) for d in docs(folder)]
    num, den = M.weighted(rows)
    exp = [("avg_wiek", _answer(num, den))] if rows else []
    assert_rows_equal(rows_of(jobs.average_age_service(spark, folder)), exp)
    pop = Counter()
    for d in docs(folder):
        pop[d["miasto_zamieszkania"]] += d["event_count"] or 0
    assert_rows_equal(rows_of(jobs.top_cities_service(spark, folder).orderBy("rank")), M.ranked(dict(pop), 10))


def test_resolved_table_answers(spark, folder):
    table = M.scan_stats(folder)
    num, den = M.weighted(list(table.values()))
    assert_rows_equal(rows_of(jobs.global_age_totals(spark, folder)), [("avg_wiek", num, den)])
    assert_rows_equal(rows_of(jobs.weighted_average_age(spark, folder)), [("avg_wiek", _answer(num, den))])
    by_city = defaultdict(list)
    for (ws, city), v in table.items():
        by_city[city].append(v)
    exp = []
    for city, vs in by_city.items():
        n, d = M.weighted(vs)
        exp.append((city, d, _answer(n, d)))
    assert_keyed_equal(rows_of(jobs.average_age_by_city(spark, folder)), exp, 1)
    pop = {city: sum(c for _, c in vs if c is not None) for city, vs in by_city.items()}
    exp = [(c, p, r) for r, c, p in M.ranked(pop)]
    assert_keyed_equal(rows_of(jobs.city_population(spark, folder)), exp, 1)
    lo, hi = M.dt.datetime(2024, 5, 6), M.dt.datetime(2024, 5, 7)
    period = defaultdict(int)
    for (ws, city), (_, c) in table.items():
        if lo <= ws < hi:
            period[city] += c or 0
    exp = [(c, p, r) for r, c, p in M.ranked(dict(period))]
    assert_keyed_equal(rows_of(jobs.city_population_in_period(spark, folder)), exp, 1)


def _reconcile(left: dict, right: dict, name: str) -> list[tuple]:
    out = []
    for k in set(left) | set(right):
        l, r = left.get(k), right.get(k)
        if r is None:
            status = f"{name}_only"
        elif l is None:
            status = "computed_only"
        elif l[1] == r[1] and M.close(l[0], r[0]):
            status = "match"
        else:
            status = "mismatch"
        out.append((k[0], k[1], l[1] if l else None, r[1] if r else None, l[0] if l else None, r[0] if r else None, status))
    return out


def _computed(folder):
    return {k: v for k, v in M.window_stats(M.events(folder)).items() if k[1] is not None}


def test_reconcile_snapshot_with_events(spark, folder):
    exp = _reconcile(M.scan_stats(folder), _computed(folder), "stored")
    assert_keyed_equal(rows_of(jobs.reconcile_snapshot_with_events(spark, folder)), exp, 2)


def test_reconcile_changelog_with_events(spark, folder):
    exp = _reconcile(M.upsert(M.change_items(folder)), _computed(folder), "published")
    assert_keyed_equal(rows_of(jobs.reconcile_changelog_with_events(spark, folder)), exp, 2)


def test_changelog_regressions_across_offset_blocks(spark, folder):
    """Tiny offset blocks give the same answer: predecessors are found across block edges."""
    from minutely.operators.delivery import count_regressions
    from minutely.functions.messages import decode_stats
    from minutely.sources import tables

    small = rows_of(count_regressions(decode_stats(tables.stats_updates(spark, folder)), block=3))
    assert_keyed_equal(small, rows_of(jobs.changelog_regressions(spark, folder)), 2)
