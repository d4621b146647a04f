"""Keyword extraction, sentence splitting, vectorization and tokenization for articles, reviews and product titles."""
