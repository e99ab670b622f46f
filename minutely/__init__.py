"""Windowed resident statistics on Spark.

Resident events arrive as JSON messages on a topic. The jobs in this package
parse them, keep a mean age and an event count per one-minute window and city,
publish every change as a changelog, fold the changelog into a keyed
statistics table, and answer two questions from that table: the count-weighted
average age and the ten most populated cities. Around that chain sit batch
reports (data quality, redeliveries, late arrivals, reconciliation) and
sketches with bounded error.

Subpackages:

- ``functions``: column expressions (UTF-8 decoding, payload parsing, JSON
  encoding of statistics, instant parsing, time buckets).
- ``sources``: topic readers and writers, the stored statistics collection,
  the changelog decoder and the synthetic event generator.
- ``operators``: DataFrame-to-DataFrame building blocks (window statistics,
  keyed upserts, reports, sketches, reconciliation).
- ``streaming``: the Structured Streaming jobs.
- ``plans``: ready-to-run jobs that take a session and a folder of tables.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
