"""Text corpus and embedding preparation for language model training."""
