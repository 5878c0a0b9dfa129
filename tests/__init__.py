"""Tests for the linkrank library."""
