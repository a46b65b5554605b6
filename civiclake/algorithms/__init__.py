"""Distributed algorithms that return exact results on heavily skewed data."""
