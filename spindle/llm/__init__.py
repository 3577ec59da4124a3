"""Preparing text corpora for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text``, ``lang``,
``source``, ``n_chars``): a general function on DataFrames, and a ``*_job(spark, folder)``
wrapper that reads the tables of a folder and applies it with production parameters.
"""
