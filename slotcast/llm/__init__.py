"""Text preprocessing for language-model training: filtering, deduplication, tokenising and layout.

The operators take and return DataFrames; ``jobs`` applies each to its table in a data directory.
This package depends on the rest of the library, but never the reverse.
"""
