"""Streaming jobs, writers, wire-format laws, the generator and the forecast."""

from __future__ import annotations

import functools
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from minutely.functions.messages import decode_stats
from minutely.plans import jobs
from minutely.session import run_dir
from minutely.sources import tables
from minutely.sources.topics import read_topic
from tests import model as M
from tests.compare import assert_keyed_equal, assert_rows_equal, rows_of


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture
def small(data_root):
    return f"{data_root}/sf0.001"


@functools.lru_cache(maxsize=None)
def evs(folder: str):
    return M.events(folder)


def _stats(folder, seconds=60, with_null_city=True):
    return [(k[0], k[1], v[0], v[1]) for k, v in M.window_stats(evs(folder), seconds).items() if with_null_city or k[1] is not None]


def test_resident_window_stream(spark, folder):
    assert_keyed_equal(rows_of(jobs.resident_window_stream(spark, folder, console_rows=0)), _stats(folder), 2)


def test_end_to_end_and_fused(spark, folder):
    exp = _stats(folder, with_null_city=False)
    assert_keyed_equal(rows_of(jobs.resident_stats_end_to_end(spark, folder)), exp, 2)
    assert_keyed_equal(rows_of(jobs.fused_stream_to_stats_table(spark, folder)), exp, 2)


def test_stream_daily_city_stats(spark, folder):
    assert_keyed_equal(rows_of(jobs.stream_daily_city_stats(spark, folder)), _stats(folder, 86400), 2)


def test_stream_live_answers(spark, folder):
    pop = Counter(e["city"] for e in evs(folder) if e["city"] is not None)
    assert_rows_equal(rows_of(jobs.stream_top_cities_live(spark, folder).orderBy("rank")), M.ranked(dict(pop), 10))
    stats = _stats(folder, with_null_city=False)
    num, den = M.weighted([(s[2], s[3]) for s in stats])
    exp = [("avg_wiek", num / den)] if den else []
    assert_rows_equal(rows_of(jobs.stream_average_age_live(spark, folder)), exp)


def test_stream_dedup_redeliveries(spark, folder):
    first = {}
    for r in M.load(folder, "raw_messages"):
        k = (r["value"], r["timestamp"])
        if k not in first or (r["partition"], r["offset"]) < first[k][:2]:
            first[k] = (r["partition"], r["offset"], r["value"], r["timestamp"])
    assert_keyed_equal(rows_of(jobs.stream_dedup_redeliveries(spark, folder)), list(first.values()), 2)


def test_stream_parse_quarantine(spark, folder):
    exp = []
    for r in M.load(folder, "raw_messages"):
        obj = M.first_object(M.text_of(r["value"]))
        if r["value"] is None:
            reason = "null_value"
        elif obj is None:
            reason = "not_object"
        elif not any(f in obj for f in (M.FIRST, M.LAST, M.AGE, M.CITY)):
            reason = "no_known_field"
        else:
            continue
        exp.append((r["partition"], r["offset"], r["timestamp"], reason, M.text_of(r["value"])))
    assert_keyed_equal(rows_of(jobs.stream_parse_quarantine(spark, folder)), exp, 2)


def test_encode_stats_messages_round_trip(spark, folder):
    msgs = jobs.encode_stats_messages(spark, folder)
    got = rows_of(msgs)
    exp = {(s[0], s[1]): s for s in _stats(folder)}
    assert len(got) == len(exp)
    for ws, city, key, value in got:
        assert key == ws.strftime("%Y-%m-%d %H:%M:%S")
        obj = json.loads(value)
        assert list(obj) == [k for k in ("eventTime", "avg_wiek", "count", "miasto zamieszkania") if k in obj]
        assert obj["eventTime"] == ws.strftime("%Y-%m-%dT%H:%M:%S.000Z")
        assert json.dumps(obj, ensure_ascii=False, separators=(",", ":")) == value
        assert ("miasto zamieszkania" in obj) == (city is not None)
        if city is not None:
            assert obj["miasto zamieszkania"] == city and "\\u" not in value
    decoded = decode_stats(msgs.select(F.lit(0).alias("partition"), F.lit(0).cast("bigint").alias("offset"), F.col("value").cast("binary").alias("value")))
    back = rows_of(decoded.select("window_start", "city", "avg_age", "event_count"))
    assert_keyed_equal(back, list(exp.values()), 2)


def test_publish_resident_events_law(spark, folder):
    raw = {(r["partition"], r["offset"]): r for r in M.load(folder, "raw_messages")}
    got = rows_of(jobs.publish_resident_events(spark, folder))
    keep = {k for k, r in raw.items() if M.parse_record(r)["is_object"]}
    assert {(g[0], g[1]) for g in got} == keep
    for sp, so, key, value, ts in got:
        assert key is None and ts == raw[(sp, so)]["timestamp"]
        assert all(b < 0x80 for b in value)
        a, b = M.parse_record({**raw[(sp, so)], "value": bytes(value)}), M.parse_record(raw[(sp, so)])
        assert (a["first_name"], a["last_name"], a["age"], a["city"]) == (b["first_name"], b["last_name"], b["age"], b["city"])
        fields = zip((M.FIRST, M.LAST, M.AGE, M.CITY), (b["first_name"], b["last_name"], b["age"], b["city"]))
        assert bytes(value) == json.dumps({k: v for k, v in fields if v is not None}).encode()


def test_archive_parsed_events_rerun_replaces(spark, small):
    first = rows_of(jobs.archive_parsed_events(spark, small))
    again = rows_of(jobs.archive_parsed_events(spark, small))
    exp = [(e["partition"], e["offset"], e["ts"], e["first_name"], e["last_name"], e["age"], e["city"], M.utc_day(e["ts"])) for e in evs(small)]
    assert_keyed_equal(first, exp, 2)
    assert_keyed_equal(again, exp, 2)


def test_synthetic_event_generation_laws(spark, small):
    pools = M.load(small, "name_pools")
    by_pool = {p: {r["value"] for r in pools if r["pool"] == p} for p in ("first_name", "last_name", "city")}
    a = jobs.synthetic_event_generation(spark, small, n=3000, seed=7).orderBy("event_id")
    rows = rows_of(a)
    assert [r[0] for r in rows] == list(range(3000))
    assert all(r[1] in by_pool["first_name"] and r[2] in by_pool["last_name"] and r[4] in by_pool["city"] for r in rows)
    assert all(10 <= r[3] <= 99 for r in rows)
    assert rows[0][5] == M.dt.datetime(2024, 5, 6)
    steps = [(y[5] - x[5]).total_seconds() for x, y in zip(rows, rows[1:])]
    assert all(0 <= s <= 1.0 for s in steps)
    from minutely.sources.synthetic import generate_events

    same = rows_of(generate_events(spark, tables.name_pools(spark, small).repartition(3), 3000, 7, block=64).orderBy("event_id"))
    assert same == rows
    other = rows_of(jobs.synthetic_event_generation(spark, small, n=3000, seed=8).orderBy("event_id"))
    assert other != rows


def test_forecast_beats_flat_mean_on_held_out_day(spark, data_root):
    """Train on all but the last day, forecast it, and compare with a flat per-city mean."""
    from minutely.functions.payload import parse_events
    from minutely.operators.traffic import forecast_hourly

    folder = f"{data_root}/sf0.1"
    ev = parse_events(tables.raw_messages(spark, folder))
    last = ev.agg(F.max("ts")).first()[0]
    cut = M.dt.datetime(last.year, last.month, last.day)
    train = ev.where(F.col("ts") < F.lit(cut))
    fc = {(r[0], r[1]): r[3] for r in rows_of(forecast_hourly(train, 24))}
    actual = Counter()
    for e in M.events(folder):
        if e["city"] is not None and e["ts"] >= cut:
            actual[(e["city"], M.utc_hour(e["ts"]))] += 1
    hours = {h for _, h in fc}
    train_hours = len({M.utc_hour(e["ts"]) for e in M.events(folder) if e["ts"] < cut})
    totals = Counter(e["city"] for e in M.events(folder) if e["city"] is not None and e["ts"] < cut)
    flat = {c: n / train_hours for c, n in totals.items()}
    cities = {c for c, _ in fc}
    err_fc = sum(abs(fc[(c, h)] - actual[(c, h)]) for c in cities for h in hours)
    err_flat = sum(abs(flat.get(c, 0.0) - actual[(c, h)]) for c in cities for h in hours)
    assert err_fc <= err_flat


def test_stream_jobs_read_topics_stored_as_folders(spark, small):
    """A tables folder whose topics are folders of part files streams the same records."""
    folder = run_dir(spark, "folder-topics")
    for name in ("raw_messages", "stats_updates", "stats_snapshot", "name_pools"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert_keyed_equal(rows_of(jobs.resident_window_stream(spark, folder, console_rows=0)), _stats(small), 2)
    exp = rows_of(jobs.changelog_upsert_receiver(spark, small))
    assert_keyed_equal(rows_of(jobs.changelog_upsert_receiver(spark, folder)), exp, 2)


def test_live_average_is_kept_incrementally_over_many_batches(spark, small):
    """After every micro-batch the kept answer equals the answer recomputed from the whole table."""
    from minutely.operators import reports
    from minutely.operators.upsert import latest_per_field
    from minutely.sources.topics import stream_topic
    from minutely.streaming import jobs as streams
    from minutely.streaming import table as stats_table

    out = run_dir(spark, "live-average")
    raw = tables.raw_messages(spark, small)
    top = raw.agg(F.max("offset")).first()[0]
    step = top // 5 + 1
    for i in range(5):
        piece = raw.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        piece.coalesce(1).write.parquet(f"{out}/topic/piece={i}")
    handler = streams.average_age_upsert(spark, f"{out}/table", f"{out}/null_city", f"{out}/answers")
    source = stream_topic(spark, f"{out}/topic/*", max_files_per_trigger=1)
    q = streams.run(streams.start_window_job(source, f"{out}/checkpoint", on_batch=handler))
    batches = sorted({p["batchId"] for p in q.recentProgress})
    assert len(batches) >= 5
    items = stats_table.read_items(spark, f"{out}/table")
    for b in batches:
        upto = items.where(F.col("part") <= F.lit(f"b{b:012d}"))
        table = latest_per_field(upto, ("window_start", "city"), ("avg_age", "event_count"), "seq")
        expected = rows_of(reports.weighted_mean(table))
        got = rows_of(spark.read.parquet(f"{out}/answers/batch_id={b}"))
        assert_rows_equal(got, expected)


def _window_job_runs(spark, records, folder, pieces):
    """Run the window job after each part of the topic arrives, always from the same checkpoint."""
    from minutely.sources.topics import stream_topic
    from minutely.streaming import jobs as streams

    top = records.agg(F.max("offset")).first()[0]
    step = top // pieces + 1
    for i in range(pieces):
        part = records.where((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        part.write.parquet(f"{folder}/topic/piece={i}")
        topic = stream_topic(spark, f"{folder}/topic/*")
        streams.run(streams.start_window_job(topic, f"{folder}/checkpoint", f"{folder}/changelog"))
    return rows_of(jobs.latest_published(spark, f"{folder}/changelog"))


def test_restarted_window_job_drops_only_late_records(spark, data_root):
    folder = run_dir(spark, "late-drop")
    got = _window_job_runs(spark, tables.raw_messages(spark, f"{data_root}/sf0.01"), folder, 6)
    full = {(r[0], r[1]): r[3] for r in rows_of(jobs.window_city_stats(spark, f"{data_root}/sf0.01"))}
    assert all(r[3] <= full[r[0], r[1]] for r in got)
    assert 0.9 * sum(full.values()) < sum(r[3] for r in got) < sum(full.values())
    log = read_topic(spark, f"{folder}/changelog")
    assert log.count() == log.select("partition", "offset").distinct().count()


def test_published_events_can_be_streamed(spark, small, monkeypatch):
    """The published folder holds full records; the window job reads them and finds the same events."""
    from minutely.sources import topics
    from minutely.streaming import jobs as streams

    sent = []
    monkeypatch.setattr(jobs, "write_kafka_topic", lambda records, servers, topic: sent.append((records, servers, topic)))
    jobs.publish_resident_events(spark, small, kafka_servers="broker:9092")
    records, servers, topic = sent[0]
    assert (servers, topic) == ("broker:9092", "raw_topic") and tuple(records.columns) == topics.ENVELOPE_COLUMNS
    assert records.where("partition IS NULL OR offset IS NULL OR topic IS NULL").count() == 0
    out = run_dir(spark, "published")
    topics.write_topic(records, f"{out}/topic")
    source = topics.stream_topic(spark, f"{out}/topic")
    streams.run(streams.start_window_job(source, f"{out}/checkpoint", f"{out}/changelog"))
    assert sum(r[3] for r in rows_of(jobs.latest_published(spark, f"{out}/changelog"))) == records.count()


def test_kafka_writer_sends_key_and_value(spark, monkeypatch):
    from pyspark.sql.readwriter import DataFrameWriter

    from minutely.sources import topics

    seen = {}
    monkeypatch.setattr(DataFrameWriter, "format", lambda self, kind: seen.update(kind=kind, columns=self._df.columns) or self)
    monkeypatch.setattr(DataFrameWriter, "options", lambda self, **options: seen.update(options) or self)
    monkeypatch.setattr(DataFrameWriter, "save", lambda self: seen.update(saved=True))
    records = spark.createDataFrame([(b"k", b"v", "t")], "key binary, value binary, topic string")
    topics.write_kafka_topic(records, "broker:9092", "computed_data")
    assert seen == {
        "kind": "kafka",
        "columns": ["key", "value"],
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "computed_data",
        "kafka.compression.type": "gzip",
        "saved": True,
    }


def test_console_shows_keys_and_values(spark, small, capsys):
    messages = rows_of(jobs.print_window_updates(spark, small, rows=5))
    printed = capsys.readouterr().out
    assert "window updates, batch 0" in printed
    shown = [line.split("|")[1:3] for line in printed.splitlines() if line.startswith("|20")]
    assert 0 < len(shown) <= 5
    assert all(any(key == k and v.startswith(value[:17]) for _, k, v in messages) for key, value in shown)


def test_receiver_goes_on_where_it_stopped(spark, small):
    """Records added after the first run are applied; the first ones aren't applied again."""
    whole = rows_of(jobs.changelog_upsert_receiver(spark, small))
    folder, work = run_dir(spark, "receiver-tables"), run_dir(spark, "receiver-work")
    spark.read.parquet(f"{small}/stats_snapshot.parquet").write.parquet(f"{folder}/stats_snapshot.parquet")
    log = tables.stats_updates(spark, small)
    half = log.approxQuantile("offset", [0.5], 0.0)[0]
    log.where(F.col("offset") <= half).write.parquet(f"{folder}/stats_updates.parquet")
    jobs.changelog_upsert_receiver(spark, folder, work_dir=work)
    log.where(F.col("offset") > half).write.mode("append").parquet(f"{folder}/stats_updates.parquet")
    assert_keyed_equal(rows_of(jobs.changelog_upsert_receiver(spark, folder, work_dir=work)), whole, 2)
    assert spark.read.parquet(f"{work}/table").where("part != 'a_snapshot'").select("part").distinct().count() == 2
