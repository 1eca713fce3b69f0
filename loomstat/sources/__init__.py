"""Scans, sources and sinks: the landing tables, versioned tables and file exchange formats."""
