"""Operators that turn crawled documents into training data for language models.

The package builds on the library's general operators, and nothing outside it depends on it.
Documents are rows with ``doc_id`` and ``text`` columns. Columns added by an operator overwrite
existing columns of the same name (case-insensitive); other extra columns are ignored or passed
through.
"""
