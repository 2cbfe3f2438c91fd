"""Operators that turn a raw text corpus into training data: extract, filter, deduplicate, mix, pack and search."""
