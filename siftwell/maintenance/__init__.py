"""Maintenance of persisted indexes: resumable rebuilds, forced rebuilds, startup sync and refreshes."""
