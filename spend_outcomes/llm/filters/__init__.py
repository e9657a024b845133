"""Filters and scores for selecting training documents."""
