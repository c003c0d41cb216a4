"""Tests for ``tallymart.operators``."""
