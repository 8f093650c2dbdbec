"""Text corpus preparation for LLM training: filtering, deduplication, scoring, mixing and output formats.

Nothing else in rowtrail depends on this package. See ``README.md`` in this directory for the operators.
"""
