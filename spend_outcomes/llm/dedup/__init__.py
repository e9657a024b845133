"""Text deduplication and benchmark decontamination."""
