"""DataFrame-to-DataFrame building blocks: windows, upserts, reports, sketches, reconciliation."""
