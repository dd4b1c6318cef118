"""Structured Streaming jobs over staged trips: bronze ingest, silver upkeep, hourly revenue."""
