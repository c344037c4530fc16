"""Reusable relational operators that handle data skew."""
