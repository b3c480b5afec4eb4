"""Text preprocessing for language-model training: extraction, filtering, deduplication, mixing and tokenization.

The rest of the library does not depend on this package.
"""
