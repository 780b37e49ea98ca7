"""Operators that turn raw documents and web pages into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise,
an operator returns every input row with its result columns added. Result columns overwrite input
columns of the same name, and all other columns pass through unchanged.
"""
