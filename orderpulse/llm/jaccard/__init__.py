"""Exact Jaccard similarity self-join on word shingles, using prefix filtering on token combinations."""
