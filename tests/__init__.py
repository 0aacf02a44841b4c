"""Tests for the linkwalk library."""
