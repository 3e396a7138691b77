"""Ingestion of raw lines and topic records into clean, typed tables, and feed quality checks."""
