"""Structured Streaming: event time, windows, patterns, sinks and job execution."""
