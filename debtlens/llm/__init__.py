"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. Every operator treats null
text as an empty string, accepts empty input, and ignores extra columns regardless of their names;
filters pass them through unchanged. See `README.md` in this package for usage.
"""
