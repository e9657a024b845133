"""Ranked lexical search over a corpus."""
