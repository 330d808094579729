"""Text corpus preparation for language models: cleaning, filtering, near-duplicates and tokens."""
