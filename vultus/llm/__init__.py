"""Training-data operators: search, de-duplication, filtering, scoring, mixing and packing of text corpora.

Each module holds one operator as ``DataFrame -> DataFrame``; ``jobs`` applies
them to the ``documents``, ``embeddings`` and ``labels`` tables of a folder.
"""
