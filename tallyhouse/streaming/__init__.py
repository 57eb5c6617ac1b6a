"""Structured Streaming jobs that incrementally update the lake.

Corrections and late data can arrive months after a transaction and must still be processed, so no
watermark could safely evict entries from Spark's state store, which would also confine a hot key to one
task. State is therefore stored in lake tables, and each micro-batch runs as a regular batch job against them.
Table writes are idempotent per micro-batch, so a restart safely completes an interrupted one.
"""
