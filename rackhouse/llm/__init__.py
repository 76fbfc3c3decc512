"""Operators that prepare text, page and embedding tables for language-model training.

Each module holds one operator with a general interface and a `*_job(spark, base_dir)` function
that applies it to a whole table. Nothing else in the library imports this package.
"""
