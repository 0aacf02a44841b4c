"""Corpus-wide passage deduplication using recompression."""
