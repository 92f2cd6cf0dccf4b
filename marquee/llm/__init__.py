"""Operators that prepare text, web pages and vectors for language-model training."""
