"""Data sources and sinks: extracts, the portal API, the landing zone and stored tables."""
