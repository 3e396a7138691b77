"""Tests for the shopsignal library."""
