"""Text corpus preparation for LLM training: filtering, near-duplicate detection, tokenization, packing and search."""
