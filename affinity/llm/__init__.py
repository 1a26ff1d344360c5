"""Text preparation for language-model training: extraction, filtering, deduplication, mixing and tokenization.

Every operator takes and returns DataFrames, and ``jobs`` applies each to the tables in a data directory.
The rest of the library does not depend on this package.
"""
