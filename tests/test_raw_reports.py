"""Raw-topic jobs against the plain-Python model, on the sf0.01 tables and the odd tables."""

from __future__ import annotations

import functools
import math
from collections import Counter, defaultdict

import pytest

from minutely.plans import jobs
from tests import model as M
from tests.compare import assert_keyed_equal, assert_rows_equal, rows_of

FOLDERS = ["sf0.01", "odd"]


@functools.lru_cache(maxsize=None)
def raw(folder: str):
    return M.load(folder, "raw_messages")


@functools.lru_cache(maxsize=None)
def evs(folder: str):
    return [M.parse_record(r) for r in raw(folder)]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_decode_message_text(spark, folder):
    exp = [(r["partition"], r["offset"], M.text_of(r["value"])) for r in raw(folder)]
    assert_keyed_equal(rows_of(jobs.decode_message_text(spark, folder)), exp, 2)


def test_parse_resident_payload(spark, folder):
    exp = [(e["partition"], e["offset"], e["ts"], e["first_name"], e["last_name"], e["age"], e["city"]) for e in evs(folder)]
    assert_keyed_equal(rows_of(jobs.parse_resident_payload(spark, folder)), exp, 2)


@pytest.mark.parametrize("seconds", [60, 86400])
def test_window_city_stats(spark, folder, seconds):
    exp = [(k[0], k[1], v[0], v[1]) for k, v in M.window_stats(evs(folder), seconds).items()]
    length = "1 minute" if seconds == 60 else "1 day"
    assert_keyed_equal(rows_of(jobs.window_city_stats(spark, folder, length)), exp, 2)
    if seconds == 86400:
        assert_keyed_equal(rows_of(jobs.daily_city_stats(spark, folder)), exp, 2)


def test_window_stats_deduplicated(spark, folder):
    first = {}
    for r in raw(folder):
        k = (r["value"], r["timestamp"])
        if k not in first or (r["partition"], r["offset"]) < first[k][0]:
            first[k] = ((r["partition"], r["offset"]), r)
    kept = [M.parse_record(r) for _, r in first.values()]
    exp = [(k[0], k[1], v[0], v[1]) for k, v in M.window_stats(kept).items()]
    got = rows_of(jobs.window_stats_deduplicated(spark, folder))
    assert_keyed_equal(got, exp, 2)
    full = M.window_stats(evs(folder))
    assert {(r[0], r[1]) for r in got} == set(full)
    assert all(r[3] <= full[(r[0], r[1])][1] for r in got)


def test_exact_average_age(spark, folder):
    ages = [e["age"] for e in evs(folder) if e["age"] is not None]
    exp = [(len(ages), sum(ages) / len(ages) if ages else None)]
    assert_rows_equal(rows_of(jobs.exact_average_age(spark, folder)), exp)


def test_average_age_by_day(spark, folder):
    g = defaultdict(list)
    for e in evs(folder):
        g[M.utc_day(e["ts"])].append(e["age"])
    exp = []
    for day, ages in g.items():
        given = [a for a in ages if a is not None]
        exp.append((day, len(ages), len(given), sum(given) / len(given) if given else None))
    assert_keyed_equal(rows_of(jobs.average_age_by_day(spark, folder)), exp, 1)


def test_average_age_bias(spark, folder):
    with_city = [e for e in evs(folder) if e["city"] is not None]
    stats = M.window_stats(with_city)
    num = sum(avg * cnt for avg, cnt in stats.values() if avg is not None)
    den = sum(cnt for _, cnt in stats.values())
    ages = [e["age"] for e in with_city if e["age"] is not None]
    service = num / den if den else None
    plain = sum(ages) / len(ages) if ages else None
    diff = None if service is None or plain is None else service - plain
    assert_rows_equal(rows_of(jobs.average_age_bias(spark, folder)), [(service, plain, diff)])


def test_top_cities_per_day(spark, folder):
    g = defaultdict(Counter)
    for e in evs(folder):
        if e["city"] is not None:
            g[M.utc_day(e["ts"])][e["city"]] += 1
    exp = [(day, rank, city, n) for day, c in g.items() for rank, city, n in M.ranked(dict(c), 10)]
    assert_keyed_equal(rows_of(jobs.top_cities_per_day(spark, folder)), exp, 3)


def test_busiest_and_peak_windows(spark, folder):
    stats = [(k[0], k[1], v[0], v[1]) for k, v in M.window_stats(evs(folder)).items() if k[1] is not None]
    order = sorted(stats, key=lambda s: (-s[3], s[0], s[1].encode()))
    exp = [(i + 1, s[0], s[1], s[3], s[2]) for i, s in enumerate(order[:10])]
    assert_rows_equal(rows_of(jobs.busiest_windows(spark, folder).orderBy("rank")), exp)
    peak = {}
    for s in stats:
        best = peak.get(s[1])
        if best is None or (s[3], -s[0].timestamp()) > (best[3], -best[0].timestamp()):
            peak[s[1]] = s
    exp = [(c, s[0], s[3], s[2]) for c, s in peak.items()]
    assert_keyed_equal(rows_of(jobs.peak_window_per_city(spark, folder)), exp, 1)


def test_city_activity_span(spark, folder):
    g = defaultdict(list)
    for e in evs(folder):
        if e["city"] is not None:
            g[e["city"]].append(e["ts"])
    exp = [(c, min(t), max(t), len({M.floor_ts(x, 60) for x in t}), len(t)) for c, t in g.items()]
    assert_keyed_equal(rows_of(jobs.city_activity_span(spark, folder)), exp, 1)


def test_age_distribution_by_city(spark, folder):
    c = Counter((e["city"], e["age"] // 10 * 10) for e in evs(folder) if e["city"] is not None and e["age"] is not None and 10 <= e["age"] <= 99)
    exp = [(k[0], k[1], n) for k, n in c.items()]
    assert_keyed_equal(rows_of(jobs.age_distribution_by_city(spark, folder)), exp, 2)


def _residents(folder):
    events, pairs = Counter(), defaultdict(set)
    for e in evs(folder):
        if e["city"] is None:
            continue
        events[e["city"]] += 1
        if e["first_name"] is not None and e["last_name"] is not None:
            pairs[e["city"]].add((e["first_name"], e["last_name"]))
    return {c: (n, len(pairs[c])) for c, n in events.items()}


def test_distinct_residents_by_city(spark, folder):
    exp = [(c, n, r) for c, (n, r) in _residents(folder).items()]
    assert_keyed_equal(rows_of(jobs.distinct_residents_by_city(spark, folder)), exp, 1)


def test_approx_distinct_residents_by_city(spark, folder):
    exact = _residents(folder)
    got = {r[0]: (r[1], r[2]) for r in rows_of(jobs.approx_distinct_residents_by_city(spark, folder))}
    assert set(got) == set(exact)
    for city, (n, r) in exact.items():
        assert got[city][0] == n
        lo, hi = math.floor(r * 0.95), math.ceil(r * 1.05)
        assert lo <= got[city][1] <= hi, (city, r, got[city][1])


def test_approx_age_quantiles_by_city(spark, folder):
    ages = defaultdict(list)
    for e in evs(folder):
        if e["city"] is not None and e["age"] is not None:
            ages[e["city"]].append(e["age"])
    got = {r[0]: r[1:] for r in rows_of(jobs.approx_age_quantiles_by_city(spark, folder))}
    assert set(got) == set(ages)
    for city, a in ages.items():
        a.sort()
        n, med, p90 = got[city]
        assert n == len(a)
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, med), (0.9, p90)):
            positions = [i + 1 for i, x in enumerate(a) if x == v]
            assert positions and min(abs(p - n * q) for p in positions) <= tol, (city, q, v)


def test_approx_top_cities(spark, folder):
    pop = Counter(e["city"] for e in evs(folder) if e["city"] is not None)
    total = sum(pop.values())
    eps = 0.001 * total
    got = rows_of(jobs.approx_top_cities(spark, folder).orderBy("rank"))
    assert [r[0] for r in got] == list(range(1, len(got) + 1)) and len(got) == min(10, len(pop))
    assert all(abs(pop[c] - est) <= eps for _, c, est in got)
    p10 = sorted(pop.values(), reverse=True)[min(10, len(pop)) - 1]
    returned = {c for _, c, _ in got}
    assert all(c in returned for c, n in pop.items() if n > p10 + 2 * eps)
    assert all(pop[c] >= p10 - 2 * eps for c in returned)


def test_hourly_event_volume(spark, folder):
    g = defaultdict(Counter)
    rec = Counter()
    for e in evs(folder):
        h = M.utc_hour(e["ts"])
        rec[h] += 1
        if e["city"] is not None:
            g[h][e["city"]] += 1
    exp = []
    for h, n in rec.items():
        c = g[h]
        top = min(c.items(), key=lambda kv: (-kv[1], kv[0].encode())) if c else (None, 0)
        exp.append((h, n, len(c), top[0], top[1]))
    assert_keyed_equal(rows_of(jobs.hourly_event_volume(spark, folder)), exp, 1)


def test_city_traffic_anomalies(spark, folder):
    all_hours = [M.utc_hour(e["ts"]) for e in evs(folder)]
    lo, hi = min(all_hours), max(all_hours)
    hours = int((hi - lo).total_seconds() // 3600) + 1
    g = defaultdict(Counter)
    for e in evs(folder):
        if e["city"] is not None:
            g[e["city"]][M.utc_hour(e["ts"])] += 1
    exp = []
    for city, c in g.items():
        series = [0.0] * hours
        for h, n in c.items():
            series[int((h - lo).total_seconds() // 3600)] = n
        mean, sd = M.population_stddev(series)
        if sd == 0:
            continue
        for h, n in c.items():
            z = (n - mean) / sd
            if z >= 3:
                exp.append((city, h, n, mean, sd, z))
    assert_keyed_equal(rows_of(jobs.city_traffic_anomalies(spark, folder)), exp, 2, rel=1e-7)


def test_payload_field_quality(spark, folder):
    counts = {f: Counter() for f in (M.FIRST, M.LAST, M.AGE, M.CITY)}
    not_object = 0
    for r in raw(folder):
        obj = M.first_object(M.text_of(r["value"]))
        if obj is None:
            not_object += 1
            continue
        for f in counts:
            if f not in obj:
                counts[f]["missing"] += 1
            elif obj[f] is None:
                counts[f]["null"] += 1
            elif (f == M.AGE and M._as_age(obj[f]) is not None) or (f != M.AGE and isinstance(obj[f], str)):
                counts[f]["valid"] += 1
            else:
                counts[f]["wrong"] += 1
    exp = [(f, c["valid"], c["null"], c["wrong"], c["missing"], not_object) for f, c in counts.items()]
    assert_keyed_equal(rows_of(jobs.payload_field_quality(spark, folder)), exp, 1)


def test_daily_ingest_quality(spark, folder):
    g = defaultdict(lambda: [0, 0, 0, 0, 0])
    for e in evs(folder):
        row = g[M.utc_day(e["ts"])]
        row[0] += 1
        row[1] += not e["is_object"]
        row[2] += e["city"] is None
        row[3] += e["age"] is None
        row[4] += e["age"] is not None and e["age"] < 0
    exp = [(d, *v) for d, v in g.items()]
    assert_keyed_equal(rows_of(jobs.daily_ingest_quality(spark, folder)), exp, 1)


def test_oversized_message_report(spark, folder):
    exp = [
        (r["partition"], r["offset"], r["timestamp"], len(r["value"]), M.parse_record(r)["city"])
        for r in raw(folder)
        if r["value"] is not None and len(r["value"]) > 1024
    ]
    assert_keyed_equal(rows_of(jobs.oversized_message_report(spark, folder)), exp, 2)


def test_city_name_variants(spark, folder):
    c = Counter(e["city"] for e in evs(folder) if e["city"] is not None)
    groups = defaultdict(list)
    for city in c:
        groups[M.fold(city)].append(city)
    exp = []
    for f, cities in groups.items():
        if len(cities) < 2:
            continue
        canon = min(cities, key=lambda x: (-c[x], x.encode()))
        exp += [(city, f, canon, c[city]) for city in cities]
    assert_keyed_equal(rows_of(jobs.city_name_variants(spark, folder)), exp, 1)


def test_folded_city_population(spark, folder):
    c = Counter(e["city"] for e in evs(folder) if e["city"] is not None)
    groups = defaultdict(list)
    for city in c:
        groups[M.fold(city)].append(city)
    pop = {f: sum(c[x] for x in cities) for f, cities in groups.items()}
    rank = {f: r for r, f, _ in M.ranked(pop)}
    exp = [
        (f, min(cities, key=lambda x: (-c[x], x.encode())), len(cities), pop[f], rank[f])
        for f, cities in groups.items()
    ]
    assert_keyed_equal(rows_of(jobs.folded_city_population(spark, folder)), exp, 1)


def test_duplicate_delivery_report(spark, folder):
    g = defaultdict(list)
    for r in raw(folder):
        g[(r["value"], r["timestamp"])].append((r["partition"], r["offset"]))
    exp = []
    for (_, ts), occ in g.items():
        if len(occ) < 2:
            continue
        p, o = min(occ)
        exp.append((p, o, ts, len(occ), max(x for q, x in occ if q == p)))
    assert_keyed_equal(rows_of(jobs.duplicate_delivery_report(spark, folder)), exp, 2)


def test_late_message_report(spark, folder):
    by_part = defaultdict(list)
    for r in raw(folder):
        by_part[r["partition"]].append(r)
    exp = []
    for p, rs in by_part.items():
        rs.sort(key=lambda r: r["offset"])
        seen = None
        for r in rs:
            if seen is not None:
                end = M.floor_ts(r["timestamp"], 60) + M.dt.timedelta(minutes=1)
                if end <= seen - M.dt.timedelta(minutes=2):
                    exp.append((p, r["offset"], r["timestamp"], seen, (seen - r["timestamp"]).total_seconds()))
            seen = r["timestamp"] if seen is None else max(seen, r["timestamp"])
    assert_keyed_equal(rows_of(jobs.late_message_report(spark, folder)), exp, 2)


def test_late_message_report_blocks_span_partitions(spark, folder):
    """Small offset blocks give the same answer: the running maximum crosses block edges."""
    from minutely.operators.delivery import late_records
    from minutely.sources import tables

    small = rows_of(late_records(tables.raw_messages(spark, folder), block=97))
    assert_keyed_equal(small, rows_of(jobs.late_message_report(spark, folder)), 2)


def test_topic_partition_summary(spark, folder):
    g = defaultdict(list)
    for name in ("raw_messages", "stats_updates"):
        for r in M.load(folder, name):
            g[(r["topic"], r["partition"])].append(r)
    exp = [
        (t, p, len(rs), min(r["offset"] for r in rs), max(r["offset"] for r in rs),
         min(r["timestamp"] for r in rs), max(r["timestamp"] for r in rs), sum(r["value"] is None for r in rs))
        for (t, p), rs in g.items()
    ]
    assert_keyed_equal(rows_of(jobs.topic_partition_summary(spark, folder)), exp, 2)
