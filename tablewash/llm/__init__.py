"""Operators for preparing language-model training data: text, vectors and page addresses."""
