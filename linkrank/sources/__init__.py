"""Readers and writers for text files, run folders and Parquet tables."""
