"""Readers and writers for event feeds, message topics and partitioned tables."""
