"""Corpus preprocessing for language model training: deduplication, filtering, formatting and tokenization.

Row-level operators return a ``Column``, so the caller can alias the result and keep any other columns. Operators that
compare documents take a DataFrame and read only its integer id and text columns. Null text is always treated as
empty, and texts are never truncated.
"""
