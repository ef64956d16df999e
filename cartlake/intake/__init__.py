"""Jobs that ingest and validate incoming CSV files, feed responses and feed lines."""
