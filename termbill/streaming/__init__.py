"""Continuous ingest of deposit CSV exports."""
