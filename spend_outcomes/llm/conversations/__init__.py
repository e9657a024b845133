"""Structural repair of chat conversations."""
