"""Test data generators, brute-force reference implementations and comparison helpers."""
