"""Operators that prepare web text and documents for language-model training."""
