"""Operators that turn a large text corpus into training data."""
