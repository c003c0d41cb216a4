"""Tests for ``tallymart.plans``."""
