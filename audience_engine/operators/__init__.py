"""Reusable relational operators: joins, set operations, ranks, samples."""
