"""Exact (non-approximate) primitives that keep tasks small even under heavy key skew."""
