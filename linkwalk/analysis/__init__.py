"""Structural graph analysis: community detection, triangle counting and distances."""
