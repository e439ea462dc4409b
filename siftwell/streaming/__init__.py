"""Incremental maintenance of indexes, aggregates and alerts with Structured Streaming.

Spark may replay a micro-batch after a failure. Every consumer labels its writes with the batch ID, and tables skip
labels that are already committed, so each event is applied exactly once. No watermarks are used, so late events
are never dropped.
"""
