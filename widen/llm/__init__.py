"""Operators that prepare text corpora for training language models.

Each module holds one operator over Spark DataFrames; ``queries`` applies them to the
corpus tables (documents, benchmark, labels, pages, conversations, embeddings).
"""
