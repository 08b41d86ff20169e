"""Incremental versions of the jobs on Structured Streaming.

Sources are Parquet folders read as file streams; results land in an epoch
log (one folder per micro-batch, overwritten if the batch is replayed), and
the settled table is the latest row per key. Progress and aggregation state
live in the query's checkpoint, so a stop and restart neither counts a row
twice nor skips one.
"""
