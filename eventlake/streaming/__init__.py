"""Structured Streaming jobs of the lake: bronze ingest, silver, gold, strict silver with quarantine."""
