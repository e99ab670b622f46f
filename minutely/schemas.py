"""Schemas and wire names shared by every job.

Messages keep the producer's Polish field names on the wire; inside the
library the columns carry English names.
"""

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

# Wire names of the resident payload fields, in producer order:
# first name, last name, age, city of residence.
WIRE_FIRST_NAME = "imię"
WIRE_LAST_NAME = "nazwisko"
WIRE_AGE = "wiek"
WIRE_CITY = "miasto zamieszkania"
PAYLOAD_WIRE_FIELDS = (WIRE_FIRST_NAME, WIRE_LAST_NAME, WIRE_AGE, WIRE_CITY)

# Wire names of a window statistic on the changelog, in message order.
WIRE_EVENT_TIME = "eventTime"
WIRE_AVG_AGE = "avg_wiek"
WIRE_COUNT = "count"

# Label the average-age answer is published under.
AVERAGE_AGE_METRIC = "avg_wiek"

# One record of a topic: the columns a Kafka source exposes.
ENVELOPE_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)

# The fixed resident payload schema the streaming job parses against.
PAYLOAD_SCHEMA = StructType(
    [
        StructField(WIRE_FIRST_NAME, StringType()),
        StructField(WIRE_LAST_NAME, StringType()),
        StructField(WIRE_AGE, IntegerType()),
        StructField(WIRE_CITY, StringType()),
    ]
)

# A changelog value as published. The city is parsed as a variant so that a
# value that is not a JSON string can be told apart and rejected.
CHANGELOG_VALUE_SCHEMA = StructType(
    [
        StructField(WIRE_EVENT_TIME, StringType()),
        StructField(WIRE_AVG_AGE, DoubleType()),
        StructField(WIRE_COUNT, LongType()),
        StructField(WIRE_CITY, VariantType()),
    ]
)

# Parsed resident events, one per topic record.
EVENT_COLUMNS = ("partition", "offset", "ts", "first_name", "last_name", "age", "city")

# Window statistics and the keyed statistics table.
STATS_COLUMNS = ("window_start", "city", "avg_age", "event_count")
STATS_KEYS = ("window_start", "city")

STATS_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType()),
        StructField("city", StringType()),
        StructField("avg_age", DoubleType()),
        StructField("event_count", LongType()),
    ]
)
