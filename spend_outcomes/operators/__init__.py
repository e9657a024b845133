"""Skew-tolerant relational operators, implemented as DataFrame transformations."""
