"""Operators for preparing language-model training data from the archive's documents and web pages."""
