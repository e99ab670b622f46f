"""Coded and erased residents, past answers and daily runs against plain-Python rules."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from minutely.operators.answers import answer_history
from minutely.operators.privacy import keyed_code
from minutely.plans import jobs, replays
from minutely.plans.erasure import erase
from tests import model as M
from tests.compare import assert_keyed_equal, assert_rows_equal, rows_of

HOUR = dt.timedelta(hours=1)


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def by_text(rows):
    return sorted(rows, key=repr)


@pytest.mark.parametrize("secret", ["short", "a secret that is longer than one block of the hash " * 3])
def test_code_is_an_hmac_of_both_names(spark, secret):
    pairs = [("Jan", "Żak"), ("Ja", "nŻak"), ("", ""), (None, "Żak"), ("Jan", None)]
    rows = spark.createDataFrame(pairs, "a string, b string").select("a", "b", keyed_code(secret, "a", "b").alias("code")).collect()
    for a, b, code in rows:
        message = "".join(f"{len(t.encode())}:{t}" for t in (a, b)) if None not in (a, b) else None
        assert code == (message and hmac.new(secret.encode(), message.encode(), hashlib.sha256).hexdigest())
    assert len({r.code for r in rows}) == 4


@pytest.mark.parametrize("k", [3, 10])
def test_deidentified_events(spark, folder, k):
    events = M.events(folder)
    band = lambda e: (None if e["age"] is None else e["age"] // 10 * 10, e["city"])
    residents = defaultdict(set)
    for e in events:
        if None not in (e["first_name"], e["last_name"]):
            residents[band(e)].add((e["first_name"], e["last_name"]))
    got = jobs.deidentified_events(spark, folder, "s", k).collect()
    expected = [
        (e["partition"], e["offset"], M.utc_day(e["ts"]), *(band(e) if len(residents[band(e)]) >= k else (None, None))) for e in events
    ]
    assert by_text((r.partition, r.offset, r.day, r.age_from, r.city) for r in got) == by_text(expected)
    names = {(e["partition"], e["offset"]): (e["first_name"], e["last_name"]) for e in events}
    codes = {(names[r.partition, r.offset], r.resident) for r in got if r.resident}
    assert len(codes) == len({c for _, c in codes}) == len({n for n, _ in codes}) == len(set().union(*residents.values()))


def test_codes_depend_on_the_secret(spark, data_root):
    codes = lambda secret: {r.resident for r in jobs.deidentified_events(spark, f"{data_root}/sf0.001", secret).select("resident").distinct().collect()} - {None}
    assert codes("a") == codes("a") and not codes("a") & codes("b") and not codes(None) & codes(None)


def test_erase_residents(spark, folder):
    pools = defaultdict(lambda: defaultdict(list))
    for row in M.load(folder, "name_pools"):
        if row["value"] is not None:
            pools[row["pool"]][row["position"]].append(M.fold(row["value"]))
    asked = {(a, b) for n, firsts in pools["first_name"].items() for a in firsts for b in pools["last_name"].get(n, [])}
    stays = lambda e: None in (e["first_name"], e["last_name"]) or (M.fold(e["first_name"]), M.fold(e["last_name"])) not in asked
    columns = ("partition", "offset", "ts", "first_name", "last_name", "age", "city")
    events = M.events(folder)
    expected = [(*(e[c] for c in columns), M.utc_day(e["ts"])) for e in events if stays(e)]
    assert len(expected) < len(events)
    assert by_text(rows_of(jobs.erase_residents(spark, folder))) == by_text(expected)


# Residents made up for this test.
ARCHIVE = [
    (1, "Ewa", "Kos", "2024-05-06"),
    (2, " EWA", "kos ", "2024-05-06"),
    (3, "Ewa", "Lis", "2024-05-06"),
    (4, "ewa", "KOS", "2024-05-07"),
    (5, "Ewa", None, "2024-05-08"),
    (6, "Józef", "Kos", "2024-05-08"),
    (7, "Jan", "Lis", "2024-05-09"),
]


def test_no_file_of_the_archive_keeps_an_erased_resident(spark, tmp_path):
    archive = spark.createDataFrame(ARCHIVE, "n int, first_name string, last_name string, day string").withColumn("day", F.col("day").cast("date"))
    out = f"{tmp_path}/archive"
    archive.write.partitionBy("day").parquet(out)
    files = lambda: {os.path.join(d, f) for d, _, names in os.walk(out) for f in names if f.endswith(".parquet")}
    stored = lambda: sorted(n for f in files() for n in pq.ParquetFile(f).read(["n"])["n"].to_pylist())
    names = "first_name string, last_name string"
    before = files()
    erase(spark, out, archive.schema, spark.createDataFrame([(None, "Kos")], names))
    assert files() == before
    requests = spark.createDataFrame([("Ewa", "Kos"), ("EWA", "Kos"), ("józef", "KOS"), ("Jan", None)], names)
    erase(spark, out, archive.schema, requests)
    assert stored() == [3, 5, 7]
    assert {f for f in before if "05-09" in f} <= files()
    after = files()
    erase(spark, out, archive.schema, requests)
    assert files() == after


def past_answers(changes: list[dict]) -> list[tuple]:
    rows = []
    for as_of in sorted({M.utc_hour(c["timestamp"]) + HOUR for c in changes}):
        known = [c for c in changes if c["timestamp"] < as_of and c["window_start"] and c["city"] is not None]
        table = M.upsert([(c["offset"], (c["window_start"], c["city"]), c["avg_age"], c["event_count"]) for c in known])
        totals = defaultdict(int)
        for (_, city), (_, count) in table.items():
            totals[city] += count or 0
        top, weight = M.weighted(table.values())
        rows += [(as_of, rank, city, n, top / weight if weight else None) for rank, city, n in M.ranked(totals, 10)]
    return rows


def test_service_answer_history(spark, folder):
    got = rows_of(jobs.service_answer_history(spark, folder))
    assert_keyed_equal(got, past_answers(M.changes(folder)), 2)
    table = jobs.keyed_upsert(spark, folder)
    last = max(r[0] for r in got)
    assert_rows_equal(sorted(r[1:4] for r in got if r[0] == last), rows_of(jobs.reports.top_keys(table)))


def test_past_answers_follow_changes_and_gaps(spark):
    start = dt.datetime(2024, 5, 6)
    updates = [(0, "A", 5), (0, "B", 9), (1, "A", None), (7, "C", 1), (8, "B", 2), (40, None, 3), (41, "A", 7)]
    rows = [
        {"offset": n, "timestamp": start + hour * HOUR, "window_start": start, "city": city, "avg_age": 30.0 + n, "event_count": count}
        for n, (hour, city, count) in enumerate(updates)
    ]
    schema = "offset long, timestamp timestamp, window_start timestamp, city string, avg_age double, event_count long"
    decoded = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    assert_keyed_equal(rows_of(answer_history(decoded)), past_answers(rows), 2)
    assert answer_history(decoded.where("city is null")).count() == answer_history(decoded.limit(0)).count() == 0


def test_scheduled_runs_add_up_to_one_run(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = rows_of(replays.scheduled_stats_runs(spark, folder))
    events = [e for e in M.events(folder) if e["city"] is not None]
    last = defaultdict(lambda: dt.datetime.min)
    for e in events:
        noon = M.utc_hour(e["ts"]).replace(hour=12, minute=0, second=30)
        start = noon if e["ts"] < noon else noon + 24 * HOUR
        key = M.floor_ts(e["ts"], 60), e["city"]
        last[key] = max(last[key], start)
    assert_keyed_equal(got, [(*key, *stats, last[key]) for key, stats in M.window_stats(events).items()], 2)
    assert len({r[4] for r in got}) >= 4
