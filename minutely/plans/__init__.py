"""Ready-to-run jobs that take a Spark session and a folder of input tables."""
