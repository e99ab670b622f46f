"""Structured Streaming jobs and the keyed statistics table they upsert into."""
