"""Preparation of training text: filters, deduplication, mixing, encoding and materialisation."""
