"""Operators that turn a crawled corpus into training data; nothing else in the package uses them."""
