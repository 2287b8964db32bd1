"""Structured Streaming forms of the jobs.

Every streaming job takes a streaming DataFrame, output folders and a
checkpoint folder, starts one query and returns the ``StreamingQuery``.
Results are written by ``foreachBatch`` sinks that are idempotent per batch
id, so a batch replayed after a failure or restart replaces its own output
instead of adding to it.
"""
