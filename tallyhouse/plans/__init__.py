"""Ready-to-run jobs. Each takes a session and a folder of raw feeds, and returns its result.

A job that stores tables does so in a new lake in the cluster's shared folder, and returns what it stored.
Money is exact inside a job and a double in its result. The folder ``sql`` states the exact jobs once
more, in plain SQL for DuckDB, as an independent check.
"""
