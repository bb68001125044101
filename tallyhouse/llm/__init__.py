"""Operators that turn a raw text corpus into training data for a language model.

Nothing else in the library depends on this package.
"""
