"""Operators for preparing language-model training text: de-duplication, quality, mixing, packing, search."""
