"""Tests for ``tallymart.queries``."""
