"""Operators for preparing language-model training data from documents, pages and vectors."""
