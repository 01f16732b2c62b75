"""Preparation of training text for language models.

Ten operators over documents and embeddings: tokenizing, token files, quality
scoring, line and document deduplication, mixing, secret scans and vector
search.  Each module holds one operator with a general interface and a
``*_query`` function that applies it to a folder of tables.
"""
