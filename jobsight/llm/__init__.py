"""Preparation of text corpora for training language models.

Each module holds one operator over whole tables of documents, pages or
vectors; the functions in :mod:`jobsight.llm.queries` apply them to the tables
of a folder.
"""
