"""Scalar functions and named measures, all built from Spark's own column functions."""
