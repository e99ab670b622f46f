"""Jobs against their reference SQL run in DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from minutely.plans import jobs
from minutely.plans.sql import BY_JOB
from tests.compare import assert_keyed_equal, rows_of

TABLES = ("raw_messages", "stats_updates", "stats_snapshot", "name_pools")

# Leading columns that identify a row of each job's output.
KEY_LEN = {
    "topic_partition_summary": 2,
    "late_message_report": 2,
    "duplicate_delivery_report": 2,
    "stream_dedup_redeliveries": 2,
    "snapshot_time_normalize": 1,
    "scan_stats_table": 2,
    "snapshot_duplicate_keys": 2,
    "average_age_service": 1,
    "top_cities_service": 2,
    "global_age_totals": 1,
    "weighted_average_age": 1,
    "average_age_by_city": 1,
    "city_population": 1,
    "city_population_in_period": 1,
}


def _plain(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return [tuple(_plain(v) for v in r) for r in con.execute(sql).fetchall()]


@pytest.mark.parametrize("name", sorted(BY_JOB))
@pytest.mark.parametrize("sub", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_root, name, sub):
    folder = f"{data_root}/{sub}"
    expected = duckdb_rows(folder, BY_JOB[name])
    actual = [tuple(_plain(v) for v in r) for r in rows_of(getattr(jobs, name)(spark, folder))]
    assert_keyed_equal(actual, expected, KEY_LEN[name])
