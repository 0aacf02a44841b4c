"""Tests for the text operators. All texts, insults and pages are synthetic."""
