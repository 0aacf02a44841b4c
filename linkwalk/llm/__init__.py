"""Operators that turn raw text into training data for language models.

They read a table of documents with the columns ``doc_id`` and ``text``. Unless documented
otherwise, each operator returns one row per input row, including duplicates and null ids, and
treats null text as empty. Other columns pass through unless overwritten by an output column of
the same name. Empty input produces an empty result.
"""
