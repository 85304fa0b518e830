"""Operators that prepare text, web pages and conversations for language-model training."""
