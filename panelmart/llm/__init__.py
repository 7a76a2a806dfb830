"""Preparation of training text: screening, deduplication, mixing and encoding of document tables."""
