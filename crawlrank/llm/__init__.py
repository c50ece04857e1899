"""Preparation of language-model training data: operators over text corpora.

Each module holds one operator over DataFrames of documents, pages or chat
turns; ``queries`` applies them to the tables of a dataset folder.
"""
