"""Exact Jaccard similarity join over word shingles. See ``join`` for the operators."""
