"""Streaming jobs that update tables incrementally as files arrive in an archive.

Each ``start_*`` function starts a query that can run indefinitely. Each ``stream_*`` job processes
all available data and returns its table; a rerun with the same target processes only new files.
Late data is never dropped, and a restart neither loses nor duplicates rows.
"""
