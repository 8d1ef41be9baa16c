"""Operators that turn a crawled document collection into language-model training data."""
