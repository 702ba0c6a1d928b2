"""Data sources and sinks: explicit schemas, keyed tables, CSV histories, topics and databases."""
