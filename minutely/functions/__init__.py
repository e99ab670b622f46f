"""Column expressions: UTF-8 decoding, payload parsing, wire formats and UTC time buckets."""
