"""Structured Streaming versions of the scan ingest, parcel upsert and running rollups."""
