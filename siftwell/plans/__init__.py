"""Immutable plans for querying an index: filters, queries, pagination and aggregations."""
