"""LLM training data preparation: cleaning, deduplication, mixing and tokenization.

Unless documented otherwise, operators take DataFrames with a BIGINT ``doc_id`` column and a
``text`` column. Nothing else in the library imports this package.
"""
