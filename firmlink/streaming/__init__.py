"""Structured Streaming jobs.

A ``start_`` function takes streaming DataFrames, stores its tables and checkpoint in a warehouse,
and returns the running query. Restarting it on the same warehouse resumes from the checkpoint. A
``stream_`` job runs such a query over a source table and returns the final table.

No stream uses a watermark: rows can arrive months late or without a timestamp, and none may be dropped.
"""
