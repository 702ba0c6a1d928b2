"""Structured Streaming jobs for bronze ingestion and incrementally updated tables.

Backfills can arrive years late and must still be processed, so no watermarks are used. Unbounded state is
kept in tables rather than in the state store: each micro-batch reads only the keys that it affects, and
every write is idempotent, so replaying a batch is safe.
"""
