"""Preparing documents as training data: filters, duplicate removal, scoring, tokens, packing."""
