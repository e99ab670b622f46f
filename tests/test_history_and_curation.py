"""Histories, the clean event table and published topics against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import json
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from minutely.functions.messages import decode_stats
from minutely.functions.payload import parse_events
from minutely.operators import reports, runs
from minutely.plans import jobs
from minutely.schemas import ENVELOPE_SCHEMA
from minutely.sources.synthetic import generate_events
from minutely.sources.topics import read_topic, stream_topic
from minutely.streaming import jobs as streams
from tests import model as M
from tests.compare import assert_keyed_equal, assert_rows_equal, rows_of

T0 = dt.datetime(2024, 5, 6)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def fold(city: str) -> str:
    return unicodedata.normalize("NFC", city.strip()).lower()


def canonical(cities) -> dict[str, str]:
    groups = defaultdict(list)
    for city, n in Counter(c for c in cities if c is not None).items():
        groups[fold(city)].append((-n, city))
    return {city: min(group)[1] for group in groups.values() for _, city in group}


def test_canonical_city_stats(spark, folder):
    events = M.events(folder)
    name = canonical(e["city"] for e in events)
    expected = M.window_stats([e | {"city": name.get(e["city"])} for e in events])
    assert_keyed_equal(rows_of(jobs.canonical_city_stats(spark, folder)), [(*k, *v) for k, v in expected.items()], 2)


def stays(events: list[dict]) -> list[tuple]:
    name = canonical(e["city"] for e in events)
    history = defaultdict(list)
    for e in sorted(events, key=lambda e: (e["ts"], e["partition"], e["offset"])):
        if None in (e["first_name"], e["last_name"], e["city"]):
            continue
        own = history[e["first_name"], e["last_name"]]
        if own and own[-1][0] == name[e["city"]]:
            own[-1][2] += 1
        else:
            own.append([name[e["city"]], e["ts"], 1])
    found = []
    for who, own in history.items():
        ends = [start for _, start, _ in own[1:]] + [None]
        found += [(*who, i + 1, city, start, end, n) for i, ((city, start, n), end) in enumerate(zip(own, ends, strict=True))]
    return found


def test_residence_history(spark, folder):
    assert_keyed_equal(rows_of(jobs.residence_history(spark, folder)), stays(M.events(folder)), 3)


@pytest.mark.parametrize("seconds", [1, 60, 10**6])
def test_residence_history_does_not_depend_on_the_blocks(spark, seconds):
    """One resident, made up for the test, with moves inside blocks, at their borders and at equal times."""
    cities = "AABBBACCCCABABBAAAC"
    rows = [("x", "y", c, T0 + dt.timedelta(seconds=i // 2 * 25), i % 2, i) for i, c in enumerate(cities)]
    events = [dict(zip(("first_name", "last_name", "city", "ts", "partition", "offset"), r, strict=True)) for r in rows]
    table = spark.createDataFrame(rows, "first_name string, last_name string, city string, ts timestamp, partition int, offset long")
    assert_keyed_equal(rows_of(runs.residence_history(table.repartition(3), seconds)), stays(events), 3)


def plain_repair(updates: list[tuple]) -> list[tuple]:
    """``updates``: window start, city, partition, offset, event count, mean age."""
    history = defaultdict(list)
    for window, city, _, _, n, mean in sorted(updates, key=lambda u: u[2:4]):
        own = history[window, city]
        if not own or n < own[-1][0]:
            own.append([n, mean])
        else:
            own[-1] = [n, own[-1][1] if mean is None else mean]
    found = []
    for key, own in history.items():
        weight = sum(n for n, mean in own if mean is not None)
        mean = sum(n * mean for n, mean in own if mean is not None) / weight if weight else None
        found.append((*key, mean, sum(n for n, _ in own), len(own)))
    return found


def test_repair_lost_state_stats(spark, folder):
    rows = decode_stats(spark.read.parquet(f"{folder}/stats_updates.parquet")).dropna(subset=["window_start", "city", "event_count"])
    updates = rows_of(rows.select("window_start", "city", "partition", "offset", "event_count", "avg_age"))
    got = rows_of(jobs.repair_lost_state_stats(spark, folder))
    assert_keyed_equal(got, plain_repair(updates), 2)
    largest = {(r[0], r[1]): 0 for r in updates}
    for r in updates:
        largest[r[0], r[1]] = max(largest[r[0], r[1]], r[4])
    assert all(n >= largest[window, city] for window, city, _, n, _ in got)


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_repair_does_not_depend_on_the_blocks(spark, block):
    counts = [1, 3, 3, 2, 5, 1, 1, 0, 0, 4, 2, 2]
    means = [None, 20.0, None, None, 31.5, None, None, 50.0, None, None, 10.0, 12.0]
    rows = [(T0, "A", i // 8, i, n, m) for i, (n, m) in enumerate(zip(counts, means, strict=True))] + [(T0, "B", 0, 99, 0, 9.0)]
    table = spark.createDataFrame(rows, "window_start timestamp, city string, partition int, offset long, event_count long, avg_age double")
    assert_keyed_equal(rows_of(runs.repaired_stats(table.repartition(3), block)), plain_repair(rows), 2)


def repaired(value: bytes | None) -> tuple:
    """First name, last name, age and city under the repairing rules."""
    fields = M.first_object(M.text_of(value)) or {}

    def get(name):
        return fields[name] if name in fields else next((v for k, v in fields.items() if k.lower() == name), None)

    age = get(M.AGE)
    age = age[1] if isinstance(age, tuple) else age if isinstance(age, str) else ""
    number = Decimal(age) if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", age) else None
    whole = number is not None and number == number.to_integral_value() and 10 <= number <= 99
    return M._as_text(get(M.FIRST)), M._as_text(get(M.LAST)), int(number) if whole else None, M._as_text(get(M.CITY))


def clean_events(rows: list[dict]) -> list[tuple]:
    first = {}
    for r in rows:
        key = r["value"], r["timestamp"]
        first[key] = min(first.get(key, (r["partition"], r["offset"])), (r["partition"], r["offset"]))
    kept = [(*at, ts, *repaired(value)) for (value, ts), at in first.items()]
    name = canonical(r[6] for r in kept)
    return [(*r[:6], name.get(r[6])) for r in kept if r[3:] != (None,) * 4]


def test_curated_resident_events(spark, folder):
    assert_keyed_equal(rows_of(jobs.curated_resident_events(spark, folder)), clean_events(M.load(folder, "raw_messages")), 2)


def test_repairs_of_single_payloads(spark, tmp_path):
    """Payloads made up for the test: field names in other case, and ages written in many ways."""
    ages = ["30", '"30"', "30.0", '"3e1"', "300E-1", "30.5", '" 30"', '"030"', "true", "9", "99", "100", "-0", "1e400", "null", "[30]", '"30x"']
    values = [f'{{"wiek": {age}, "nazwisko": "N"}}' for age in ages]
    values += ['{"WIEK": 31, "Wiek": 32}', '{"WIEK": 31, "wiek": null}', '{"IMI\\u0118": 7.10, "Miasto Zamieszkania": "X"}', "{}", "[]", '{"wiek": 5}']
    rows = [(None, v.encode(), "raw_topic", 0, i, T0, 0) for i, v in enumerate(values)] + [(None, None, "raw_topic", 0, 99, T0, 0)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).write.parquet(f"{tmp_path}/raw_messages.parquet")
    loaded = [dict(zip(("value", "partition", "offset", "timestamp"), (r[1], r[3], r[4], r[5]), strict=True)) for r in rows]
    got = rows_of(jobs.curated_resident_events(spark, str(tmp_path)))
    assert_keyed_equal(got, clean_events(loaded), 2)
    assert {r[1]: r[5] for r in got if r[5] is not None} == {0: 30, 1: 30, 2: 30, 3: 30, 4: 30, 10: 99, 17: 31}


def test_produce_resident_events(spark, folder):
    topic = jobs.produce_resident_events(spark, folder, n=3000, seed=7)
    rows = sorted(topic.collect(), key=lambda r: (r["partition"], r["offset"]))
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows) == 3000
    assert all(a["timestamp"] <= b["timestamp"] for a, b in zip(rows, rows[1:]) if a["partition"] == b["partition"])
    assert {r["topic"] for r in rows} == {"raw_topic"} and all(r["key"] is None for r in rows)
    made = jobs.synthetic_event_generation(spark, folder, 3000, 7).collect()
    names = ("first_name", "last_name", "age", "city")
    encoded = Counter((json.dumps(dict(zip((M.FIRST, M.LAST, M.AGE, M.CITY), (r[c] for c in names)))).encode(), r["ts"]) for r in made)
    assert Counter((bytes(r["value"]), r["timestamp"]) for r in rows) == encoded
    assert parse_events(topic).dropna(subset=list(names)).count() == 3000


def test_a_pool_without_a_position_is_refused(spark):
    pools = [(i, pool, i, f"v{i}") for pool in ("first_name", "last_name", "city") for i in range(100) if (pool, i) != ("city", 41)]
    with pytest.raises(ValueError, match="city"):
        generate_events(spark, spark.createDataFrame(pools, "entry_id long, pool string, position int, value string"), 10, 1)


def test_compact_stats_history(spark, folder):
    docs = M.load(folder, "stats_snapshot")
    got = jobs.compact_stats_history(spark, folder)
    starts = [M.parse_instant(d["event_time"]) for d in docs]
    cutoff = M.floor_ts(max(s for s in starts if s) - dt.timedelta(hours=24), 3600)
    hours, expected = defaultdict(lambda: [0, 0.0]), []
    for d, start in zip(docs, starts, strict=True):
        mean, n, city = d["avg_wiek"], d["event_count"], d["miasto_zamieszkania"]
        if start and start < cutoff and mean is not None and n is not None:
            total = hours[M.floor_ts(start, 3600), city]
            total[0], total[1] = total[0] + n, total[1] + n * mean
        else:
            expected.append((start, 1, city, mean, n))
    expected += [(hour, 60, city, total / n if n else None, n) for (hour, city), (n, total) in hours.items()]
    order = {"key": lambda r: tuple((v is not None, round(v, 6) if isinstance(v, float) else v) if v is not None else (False, 0) for v in r)}
    assert_rows_equal(sorted(rows_of(got), **order), sorted(expected, **order))
    assert len(hours) and got.count() <= len(docs)
    assert_rows_equal(rows_of(reports.weighted_mean(got)), rows_of(jobs.average_age_service(spark, folder)))
    assert_rows_equal(rows_of(reports.top_keys(got)), rows_of(jobs.top_cities_service(spark, folder)))


def test_publish_changelog_topic(spark, folder, tmp_path):
    topic = jobs.publish_changelog_topic(spark, folder, str(tmp_path))
    rows = topic.collect()
    assert len({(r["partition"], r["offset"]) for r in rows}) == len(rows)
    assert len({(bytes(r["key"]), r["partition"]) for r in rows}) == len({bytes(r["key"]) for r in rows})
    assert_keyed_equal(rows_of(latest_stats(topic)), rows_of(jobs.window_city_stats(spark, folder)), 2)
    assert jobs.publish_changelog_topic(spark, folder, str(tmp_path)).count() == len(rows)


def test_a_micro_batch_published_again_replaces_its_records(spark, folder, tmp_path):
    """The first run fails after publishing, before its micro-batch is recorded as done."""

    def fail(batch, batch_id):
        raise OSError("lost connection")

    topic = stream_topic(spark, folder, "raw_messages.parquet")
    with pytest.raises(StreamingQueryException, match="lost connection"):
        streams.run(streams.start_window_job(topic, f"{tmp_path}/checkpoint", f"{tmp_path}/changelog", on_batch=fail))
    published = read_topic(spark, f"{tmp_path}/changelog").count()
    again = jobs.publish_changelog_topic(spark, folder, str(tmp_path))
    assert again.count() == published == again.select("partition", "offset").distinct().count()
    assert_keyed_equal(rows_of(latest_stats(again)), rows_of(jobs.window_city_stats(spark, folder)), 2)


def latest_stats(topic):
    return decode_stats(topic).select("window_start", "city", "avg_age", "event_count")
