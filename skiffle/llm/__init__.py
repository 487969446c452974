"""Operators for preparing language-model training data: text documents and web pages."""
