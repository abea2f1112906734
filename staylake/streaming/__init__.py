"""Structured Streaming ingestion of the reservation, folio and till feeds."""
