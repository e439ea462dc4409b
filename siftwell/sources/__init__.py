"""Data sources and sinks: tables, change logs, flat files and the shared scratch directory."""
