"""Structured Streaming jobs.

Every job takes a streaming DataFrame (a message topic, a socket, or files
landing in a folder), an output folder and a checkpoint folder.  Sinks are
replay-safe: file sinks commit through their own log, and ``foreachBatch``
sinks overwrite one folder per batch id, so a batch re-run after a failure
replaces its own output instead of adding to it.
"""
