"""Preparation of text corpora for language-model training.

Each module holds one operator on a table of documents: quality scores, near
duplicates, benchmark contamination, source mixing, shards, token counts,
line rules, line duplicates, licences, language-model scores, phrases, repeated
passages and the interaction of filters.
``tidemark.llm.queries`` applies them to the tables of a data folder.
"""
