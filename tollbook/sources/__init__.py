"""Data sources and sinks: log files, input tables, shared storage and incrementally maintained tables."""
