"""Preparation of text corpora for language-model training, as Spark jobs.

Every module holds one operator on tables of documents (``doc_id``, ``text``,
...) or embeddings. Nothing else in the library imports this subpackage.
"""
