"""Tests for ``tallymart.sources``."""
