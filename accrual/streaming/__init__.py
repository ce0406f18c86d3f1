"""Structured Streaming jobs over change records arriving as Parquet files.

Each job keeps its progress in a checkpoint folder and can be stopped and
restarted at any point. Sinks are exactly-once: the file sink commits through
its own log, and foreachBatch writers replace the partition of their batch id,
so a batch replayed after a restart overwrites what it wrote before.
"""
