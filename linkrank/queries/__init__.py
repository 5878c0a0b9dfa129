"""Predefined queries over a directory of Parquet tables, each a function of ``(spark, sf_dir)``.

Queries that write output use a new directory under ``spark.checkpoint.dir``. Each module has a
companion ``<module>_sql`` with DuckDB reference queries; the tests compare their results.
"""
