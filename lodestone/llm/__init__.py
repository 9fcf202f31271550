"""Operators for preparing language-model training data: archives, filters, near-duplicate
search, mixing, packing, secret scans, token files and language-model scoring."""
