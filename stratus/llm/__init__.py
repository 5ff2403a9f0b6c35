"""Operators for preparing text corpora: tokenizing, de-duplication, filtering, formatting."""
