"""Tests for ``tallymart.streaming``."""
