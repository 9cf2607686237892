"""Approximate aggregates from fixed-size sketches, and user sampling that preserves funnels."""
