"""Operators that turn a raw text corpus into training data for language models.

Each operator takes a DataFrame of documents with `doc_id` and `text`. It selects only the columns it
needs, so extra input columns never collide with its own. Null text is treated as an empty string.
"""
