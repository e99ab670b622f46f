"""Topic readers and writers, input tables, the stored collection and the event generator."""
