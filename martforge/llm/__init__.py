"""Preparation of text corpora for language-model training.

Every module holds one operator over a DataFrame of documents (`doc_id`, `text`, `source`)
or conversation turns, and a `*_from_tables(spark, root)` entry that applies it to a whole
input table. Nothing else in the library imports this package.
"""
