"""Column-level building blocks: tokenizers, token filters and character filters."""
