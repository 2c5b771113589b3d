"""Operators that turn a table of documents into training data for language models.

Nothing else in the library depends on this package. A *word* is a run of characters other than ASCII whitespace, and
null text is treated as empty. Each operator specifies its input columns and ignores all others, regardless of name.
"""
