"""Whole jobs and reports over a lake root: each takes (spark, root) and returns a DataFrame."""
