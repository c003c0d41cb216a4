"""Tests for ``tallymart.models``."""
