"""Column expressions for text processing, similarity scores, hash keys and strict parsing."""
