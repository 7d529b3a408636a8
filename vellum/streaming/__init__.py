"""Structured Streaming jobs: file landings in, curated tables out.

Every job keeps its progress in a checkpoint folder on shared storage, so a
stopped job restarts where it left off.  Writes inside ``foreachBatch`` are
idempotent (a micro-batch replayed after a failure rewrites the same
partitions or folder), which turns Spark's at-least-once batch delivery into
exactly-once results.
"""
