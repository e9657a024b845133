"""Pseudonymize personal data (PII) by replacing it with realistic surrogates."""
