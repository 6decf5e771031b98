"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator on a DataFrame of texts, and a job that applies
it to a table of a data folder.  Nothing outside this package imports it.
"""
