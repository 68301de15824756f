"""Reusable DataFrame transformations: parsing, the four metrics, and skew-tolerant building blocks."""
