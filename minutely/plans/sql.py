"""SQL statements of what some jobs return, for checking them against another engine.

Each statement is written for DuckDB and runs over the input tables
registered as views under their table names (``raw_messages``,
``stats_updates``, ``stats_snapshot``). Only jobs whose result plain SQL can
state without reimplementing the payload parser have one.
"""

# Stored documents with the window start parsed as an instant; text that is
# not an ISO-8601 date-time with a zone designator gives null.
_STORED_DOCUMENTS = r"""
stored_documents AS (
    SELECT doc_id,
           CASE WHEN regexp_matches(event_time,
                     '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$')
                THEN TRY_CAST(event_time AS TIMESTAMPTZ) END AS window_start,
           event_time, avg_wiek, event_count, miasto_zamieszkania AS city
    FROM stats_snapshot
)"""

# The stored collection resolved to one row per key: per field, the value of
# the greatest doc_id among documents where the field is set.
_STORED_STATS = (
    _STORED_DOCUMENTS
    + """,
stored_stats AS (
    SELECT window_start, city,
           arg_max(avg_wiek, doc_id) FILTER (WHERE avg_wiek IS NOT NULL) AS avg_age,
           arg_max(event_count, doc_id) FILTER (WHERE event_count IS NOT NULL) AS event_count
    FROM stored_documents
    WHERE window_start IS NOT NULL
    GROUP BY window_start, city
)"""
)

# Per topic partition of both topics: records, offset range, time range, tombstones.
TOPIC_PARTITION_SUMMARY = """
SELECT topic, "partition",
       count(*) AS records,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp,
       count(*) FILTER (WHERE value IS NULL) AS null_values
FROM (SELECT topic, "partition", "offset", "timestamp", value FROM raw_messages
      UNION ALL
      SELECT topic, "partition", "offset", "timestamp", value FROM stats_updates)
GROUP BY topic, "partition"
"""

# Raw records whose minute window ended at least two minutes before the
# largest earlier timestamp of their partition.
LATE_MESSAGE_REPORT = """
WITH seen AS (
    SELECT "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen
    FROM raw_messages
)
SELECT "partition", "offset", "timestamp", max_seen,
       (epoch_us(max_seen) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM seen
WHERE max_seen IS NOT NULL
  AND date_trunc('minute', "timestamp") + INTERVAL 1 MINUTE <= max_seen - INTERVAL 2 MINUTE
"""

# Groups of raw records with equal value bytes and timestamp, two or more each.
DUPLICATE_DELIVERY_REPORT = """
WITH per_partition AS (
    SELECT value, "timestamp", "partition", count(*) AS n, min("offset") AS first_offset,
           max("offset") AS last_offset
    FROM raw_messages
    GROUP BY value, "timestamp", "partition"
),
ranked AS (
    SELECT *, sum(n) OVER (PARTITION BY value, "timestamp") AS copies,
           row_number() OVER (PARTITION BY value, "timestamp" ORDER BY "partition") AS rn
    FROM per_partition
)
SELECT "partition", first_offset AS "offset", "timestamp", CAST(copies AS BIGINT) AS copies, last_offset
FROM ranked
WHERE rn = 1 AND copies >= 2
"""

# One raw record per distinct (value, timestamp): the first by (partition, offset).
STREAM_DEDUP_REDELIVERIES = """
SELECT "partition", "offset", value, "timestamp"
FROM (SELECT *, row_number() OVER (PARTITION BY value, "timestamp" ORDER BY "partition", "offset") AS rn
      FROM raw_messages)
WHERE rn = 1
"""

# Every stored document with its window start as an instant and its written zone offset.
SNAPSHOT_TIME_NORMALIZE = (
    "WITH"
    + _STORED_DOCUMENTS
    + """
SELECT doc_id, window_start,
       CASE WHEN window_start IS NULL THEN NULL
            WHEN event_time LIKE '%Z' THEN 0
            ELSE CAST((CASE WHEN substr(event_time, -6, 1) = '-' THEN -1 ELSE 1 END)
                      * (CAST(substr(event_time, -5, 2) AS INTEGER) * 60
                         + CAST(substr(event_time, -2, 2) AS INTEGER)) AS INTEGER)
       END AS zone_offset_minutes,
       avg_wiek AS avg_age, event_count, city
FROM stored_documents
"""
)

# The stored collection with one row per (window start, city).
SCAN_STATS_TABLE = "WITH" + _STORED_STATS + "\nSELECT window_start, city, avg_age, event_count FROM stored_stats\n"

# Keys held by two or more stored documents.
SNAPSHOT_DUPLICATE_KEYS = (
    "WITH"
    + _STORED_DOCUMENTS
    + """
SELECT window_start, city, count(*) AS documents, list(doc_id ORDER BY doc_id) AS ids,
       CAST(sum(event_count) AS BIGINT) AS total_count
FROM stored_documents
WHERE window_start IS NOT NULL
GROUP BY window_start, city
HAVING count(*) >= 2
"""
)

# The average-age answer over every stored document as stored.
AVERAGE_AGE_SERVICE = """
SELECT 'avg_wiek' AS metric,
       CASE WHEN coalesce(sum(event_count), 0) = 0 THEN NULL
            ELSE coalesce(sum(avg_wiek * event_count), 0.0) / sum(event_count) END AS average
FROM stats_snapshot
GROUP BY 'avg_wiek'
"""

# The ten cities with the largest summed counts over every stored document.
TOP_CITIES_SERVICE = """
SELECT CAST(row_number() OVER (ORDER BY population DESC, city) AS INTEGER) AS rank, city, population
FROM (SELECT miasto_zamieszkania AS city, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS population
      FROM stats_snapshot GROUP BY miasto_zamieszkania)
ORDER BY population DESC, city
LIMIT 10
"""

# Numerator and denominator of the average over the resolved table.
GLOBAL_AGE_TOTALS = (
    "WITH"
    + _STORED_STATS
    + """
SELECT 'avg_wiek' AS metric,
       coalesce(sum(avg_age * event_count), 0.0) AS numerator,
       CAST(coalesce(sum(event_count), 0) AS BIGINT) AS denominator
FROM stored_stats
GROUP BY 'avg_wiek'
"""
)

# The count-weighted average over the resolved table.
WEIGHTED_AVERAGE_AGE = (
    "WITH"
    + _STORED_STATS
    + """
SELECT 'avg_wiek' AS metric,
       CASE WHEN coalesce(sum(event_count), 0) = 0 THEN NULL
            ELSE coalesce(sum(avg_age * event_count), 0.0) / sum(event_count) END AS average
FROM stored_stats
GROUP BY 'avg_wiek'
"""
)

# Count-weighted mean age and population per city over the resolved table.
AVERAGE_AGE_BY_CITY = (
    "WITH"
    + _STORED_STATS
    + """
SELECT city, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS population,
       CASE WHEN coalesce(sum(event_count), 0) = 0 THEN NULL
            ELSE coalesce(sum(avg_age * event_count), 0.0) / sum(event_count) END AS average
FROM stored_stats
GROUP BY city
"""
)

# Population of every city over the resolved table, ranked.
CITY_POPULATION = (
    "WITH"
    + _STORED_STATS
    + """
SELECT city, population, CAST(row_number() OVER (ORDER BY population DESC, city) AS INTEGER) AS rank
FROM (SELECT city, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS population FROM stored_stats GROUP BY city)
"""
)

# Population per city over windows starting on 2024-05-06 (UTC), ranked.
CITY_POPULATION_IN_PERIOD = (
    "WITH"
    + _STORED_STATS
    + """
SELECT city, population, CAST(row_number() OVER (ORDER BY population DESC, city) AS INTEGER) AS rank
FROM (SELECT city, CAST(coalesce(sum(event_count), 0) AS BIGINT) AS population
      FROM stored_stats
      WHERE window_start >= TIMESTAMPTZ '2024-05-06 00:00:00+00'
        AND window_start < TIMESTAMPTZ '2024-05-07 00:00:00+00'
      GROUP BY city)
"""
)

BY_JOB = {
    "topic_partition_summary": TOPIC_PARTITION_SUMMARY,
    "late_message_report": LATE_MESSAGE_REPORT,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT,
    "stream_dedup_redeliveries": STREAM_DEDUP_REDELIVERIES,
    "snapshot_time_normalize": SNAPSHOT_TIME_NORMALIZE,
    "scan_stats_table": SCAN_STATS_TABLE,
    "snapshot_duplicate_keys": SNAPSHOT_DUPLICATE_KEYS,
    "average_age_service": AVERAGE_AGE_SERVICE,
    "top_cities_service": TOP_CITIES_SERVICE,
    "global_age_totals": GLOBAL_AGE_TOTALS,
    "weighted_average_age": WEIGHTED_AVERAGE_AGE,
    "average_age_by_city": AVERAGE_AGE_BY_CITY,
    "city_population": CITY_POPULATION,
    "city_population_in_period": CITY_POPULATION_IN_PERIOD,
}
