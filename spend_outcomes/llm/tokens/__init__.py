"""Tokenization: encode text as token ids and decode them back to text."""
