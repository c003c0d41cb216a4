"""Tests for ``tallymart.functions``."""
