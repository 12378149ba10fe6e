"""Text preprocessing for language models: filtering, deduplication, privacy, tokenisation, packing and search.

Nothing else in the library depends on this package. See README.md in this directory for details.
"""
